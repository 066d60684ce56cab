import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from taxilens.llm import divergence, queries
from tests.llm.rows import SCHEMA, odd_texts, stored_documents


def expected(rows: list[tuple], least: int, top: int = 50) -> set:
    """Distances and unusual terms by the plain formulas, from (lang, source, text)."""
    counts, held = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or ""][source or ""].update(terms)
        held[lang or ""].update(set(terms))
    found = set()
    for lang, sources in counts.items():
        kept = sorted(t for t, n in held[lang].items() if n >= least)

        def shares(c):
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 1000000000 * (c[t] + 5) // total for t in kept}

        of = {s: shares(c) for s, c in sources.items()}
        everywhere = shares(sum(sources.values(), Counter()))
        for s, own in of.items():
            pairs = [(-sum(abs(own[t] - other[t]) for t in kept), name.encode()) for name, other in of.items() if name != s]
            terms = [(everywhere[t] - own[t], t.encode()) for t in kept if sources[s][t] and own[t] > everywhere[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, s, part, item.decode(), -less, rank) for rank, (less, item) in enumerate(ranked, 1)}
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_documents(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = queries.source_divergence(spark, path).collect()
    want = expected([(r["lang"], r["source"], r["text"]) for r in stored_documents(path)], 30)
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want


@pytest.mark.parametrize("most", [1 << 22, 3])
def test_odd_rows_and_small_runs(spark, monkeypatch, most):
    monkeypatch.setattr(divergence, "MOST_WORDS", most)
    texts = odd_texts() + ["One two THREE", "two two three", "É é one", None, "four", "12 34"]
    rows = [(["en", None, "de"][i % 2], ["a", "b", None, "ü"][i % 4], t) for i, t in enumerate(texts)] + [("fr", "only", "rare"), ("xx", "p", None), ("xx", "q", "1")]
    df = spark.createDataFrame([(i, t, lang, s, None, "x", "y", *range(9)) for i, (lang, s, t) in enumerate(rows)], SCHEMA).repartition(3)
    got = divergence.source_divergence(df, least_docs=2).collect()
    want = expected(rows, 2)
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert divergence.source_divergence(df.limit(0)).collect() == []


def test_shares_of_large_counts_are_exact():
    counts, totals = np.array([0, 7, 10**12, 9 * 10**14]), np.array([1_000, 13, 3 * 10**13, 9 * 10**15])
    assert divergence.share(counts, totals).tolist() == [1 + 10**9 * (c + 5) // t for c, t in zip(counts.tolist(), totals.tolist())]
