import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from taxilens.llm import components, jaccard, queries
from tests.llm.rows import documents, odd_texts, stored_documents


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    size = min(size, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def expected(texts: dict, size: int, percent: int) -> dict:
    """Compare every pair that has a shingle in common."""
    sets = {i: shingles(t, size) for i, t in texts.items()}
    holders, parent = defaultdict(list), {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for i in sorted(sets):
        common = defaultdict(int)
        for s in sets[i]:
            for j in holders[s]:
                common[j] += 1
            holders[s].append(i)
        for j, both in common.items():
            if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(sets[i]), root(i)) for i in texts}


def got(df):
    rows = df.collect()
    out = {r.doc_id: (r.n_shingles, r.component_id) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_documents(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert got(queries.near_copies(spark, path)) == expected({d["doc_id"]: d["text"] for d in stored_documents(path)}, 3, 90)


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_edited_copies_and_odd_rows(spark, size, percent):
    random.seed(5)
    texts = odd_texts()
    for length in (8, 25, 60, 130, 300):
        base = [f"w{random.randrange(900)}" for _ in range(length)]
        for _ in range(60):
            copy = list(base)
            for _ in range(random.randrange(1 + length // 15)):
                copy[random.randrange(length)] = f"x{random.randrange(9000)}"
            texts.append(" ".join(copy[: length - random.randrange(3)]))
    assert got(jaccard.near_duplicates(documents(spark, texts), size, percent)) == expected(dict(enumerate(texts)), size, percent)


def test_similar_sets_share_a_key():
    rng = np.random.default_rng(0)
    for percent in (80, 90):
        for _ in range(3000):
            both = rng.integers(1, 2**63, rng.integers(1, 400), dtype=np.uint64)
            own = [rng.integers(1, 2**63, rng.integers(0, 2 + len(both) // 8), dtype=np.uint64) for _ in range(2)]
            a, b = (np.unique(np.append(both, x)) for x in own)
            same, union = len(np.intersect1d(a, b)), len(np.union1d(a, b))
            if 100 * same >= percent * union:
                assert len(np.intersect1d(jaccard.join_keys(a, percent), jaccard.join_keys(b, percent)))
            apart = np.bitwise_count((jaccard.bit_sketch(a) ^ jaccard.bit_sketch(b)).view(np.uint64)).sum()
            assert apart <= union - same


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(3, 7), (500, 400), (400, 500)]
    df = spark.createDataFrame(links, "a long, b long")
    found = {r.id: r.component for r in components.connected_components(df).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 3 for i in [3, *range(7, 60)]} | {400: 400, 500: 400}
    assert components.connected_components(df.limit(0)).collect() == []


def test_empty_table_and_kept_rows(spark):
    docs = documents(spark, ["a b c d e f", "a b c d e f", "", None, "x"])
    assert jaccard.near_duplicates(docs.limit(0)).collect() == []
    kept = jaccard.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4]
