import os
import re
from collections import defaultdict

import pytest

from taxilens.llm import mixing, queries
from tests.llm.rows import documents, odd_texts, stored_documents


def expected_targets(sizes: dict, weights: list[float]) -> dict:
    """Share out by weight, cap, and share the excess again until no target is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), float(sum(sizes.values()))
    while open_:
        level = left / sum(weight[s] for s in open_)
        capped = {s for s in open_ if level * weight[s] > 3 * sizes[s]}
        if not capped:
            return target | {s: level * weight[s] for s in open_}
        target |= {s: 3.0 * sizes[s] for s in capped}
        left -= sum(target[s] for s in capped)
        open_ -= capped
    return target


def check(rows, docs):
    docs = {d["doc_id"]: d for d in docs}
    words = {i: len(re.findall(r"[^\x20\x09-\x0D]+", d["text"] or "")) for i, d in docs.items()}
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for i, d in docs.items():
        sizes[d["source"]] += words[i]
        largest[d["source"]] = max(largest[d["source"]], words[i])
    targets = expected_targets(sizes, queries.SOURCE_WEIGHTS)
    assert len(rows) == len(docs)
    for r in rows:
        source = docs[r.doc_id]["source"]
        assert r.size == words[r.doc_id] and r.source_size == sizes[source]
        assert r.target == pytest.approx(targets[source], abs=1e-6)
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 3
        taken[source] += r.taken
    for source, target in targets.items():
        assert abs(taken[source] - target) <= max(1.5 * largest[source], 0.02 * target)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_documents(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = queries.source_mix(spark, path).collect()
    check(rows, stored_documents(path))


def test_odd_rows_and_reruns_on_other_partitions(spark):
    texts = odd_texts() + ["w " * (i % 50) for i in range(2500)]
    sources = [["b", None, "", "é", "b", "b"][i % 6] for i in range(len(texts))]
    docs = documents(spark, texts, sources)
    rows = mixing.mix_sources(docs, queries.SOURCE_WEIGHTS).collect()
    check(rows, [{"doc_id": i, "text": t, "source": s} for i, (t, s) in enumerate(zip(texts, sources))])
    again = mixing.mix_sources(docs.repartition(7, "size"), queries.SOURCE_WEIGHTS).collect()
    assert sorted(rows) == sorted(again)


def test_no_rows_and_no_words(spark):
    docs = documents(spark, ["", None])
    assert [r.taken for r in mixing.mix_sources(docs, [1.0]).collect()] == [0, 0]
    assert mixing.mix_sources(docs.limit(0), [1.0]).collect() == []
