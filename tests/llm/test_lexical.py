import math
import os
import re
from collections import Counter

import pytest

from taxilens.llm import lexical, queries, terms
from tests.llm.rows import documents, odd_texts, stored_documents


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs: dict, items: list[tuple], k: int = 10) -> set:
    """The best documents of each item by scoring every document."""
    counts = {doc: Counter(split(text)) for doc, text in docs.items()}
    counts = {doc: c for doc, c in counts.items() if c}
    all_docs, all_terms = len(counts), sum(c.total() for c in counts.values())
    docs_with = Counter(t for c in counts.values() for t in c)
    of_item = {}
    for item, text in items:
        of_item.setdefault(item, set()).update(split(text))
    found = set()
    for item, wanted in of_item.items():
        scores = []
        for doc, c in counts.items():
            m = 100 - 90 + (90 * c.total() * all_docs) // all_terms
            score = 0
            for t in wanted & c.keys():
                weight = math.floor(1000 * math.log((2 * all_docs + 2) / (2 * docs_with[t] + 1)))
                score += weight * ((1000000000 * c[t]) // (1000 * c[t] + 8 * m))
            if score > 0:
                scores.append((-score, doc))
        found |= {(item, rank, doc, -less) for rank, (less, doc) in enumerate(sorted(scores)[:k], 1)}
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_documents(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = {r["doc_id"]: r["text"] for r in stored_documents(path)}
    rows = queries.benchmark_search(spark, path).collect()
    want = expected(docs, [(r["item_id"], r["text"]) for r in stored_documents(path, "benchmark")])
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want


@pytest.mark.parametrize("width, docs_at_once, bytes_at_once", [(1024, 2048, 1 << 25), (2, 3, 10)])
def test_ties_odd_rows_and_small_blocks(spark, monkeypatch, width, docs_at_once, bytes_at_once):
    monkeypatch.setattr(lexical, "SKETCH_WIDTH", width)
    monkeypatch.setattr(lexical, "BLOCK_DOCS", docs_at_once)
    monkeypatch.setattr(terms, "BLOCK_BYTES", bytes_at_once)
    texts = odd_texts() + ["one two", "two one", "ONE-two", "three", "alpha one", "délta DÉLTA", "42 x"] * 3
    items = [("p", "one two"), ("p", "three"), ("q", "délta 42"), ("r", None), ("s", ""), ("t", "absent"), (None, "one"), ("u", "ok one one")]
    docs, df = documents(spark, texts), spark.createDataFrame(items, "item_id string, text string")
    found = {tuple(r) for r in lexical.search_items(docs, df, k=4).collect()}
    assert found == expected(dict(enumerate(texts)), [i for i in items if None not in i], 4)
    assert lexical.search_items(docs.limit(0), df).collect() == []
    assert lexical.search_items(docs, df.limit(0)).collect() == []
