import hashlib
import os
import re

import pytest

from taxilens.llm import decontamination, queries, terms
from tests.llm.rows import documents, odd_texts, stored_documents


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs: dict, items: list[tuple], window: int = 10) -> dict:
    """Every document's number of words, places of covered words and items found, by trying every window."""
    owners = {}
    for item, text in items:
        own = words(text)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            owners.setdefault(tuple(own[i : i + size]), set()).add(str(item))
    sizes, found = {len(w) for w in owners}, {}
    for doc, text in docs.items():
        own, hit, held = words(text), set(), set()
        for size in sizes:
            for i in range(len(own) - size + 1):
                if of := owners.get(tuple(own[i : i + size])):
                    hit |= set(range(i, i + size))
                    held |= of
        found[doc] = len(own), hit, sorted(held)
    return found


def as_sets(rows) -> dict:
    return {r.doc_id: (r.n_words, {i for s in r.spans for i in range(s.start, s.end)}, r["items"]) for r in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_documents(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = {r["doc_id"]: r["text"] for r in stored_documents(path)}
    want = expected(docs, [(r["item_id"], r["text"]) for r in stored_documents(path, "benchmark") if r["text"] is not None])
    rows = queries.contaminated_documents(spark, path).collect()
    digest = lambda items: hashlib.sha256(",".join(items).encode()).hexdigest()
    assert {tuple(r) for r in rows} == {
        (doc, n, len(hit), len(items), digest(items), bool(hit)) for doc, (n, hit, items) in want.items()
    }
    assert len(rows) == len(docs) and sum(r.contaminated for r in rows) > 0


LETTERS = "a b c d e f g h i j k l m n o p q r s t".split()


def small_tables(spark):
    passage = " ".join(LETTERS)
    texts = odd_texts() + [
        "x " + passage[:19] + " y", "X! " + passage[:19].upper() + ".", passage[:17], "gamma short item gamma", "a " * 500, passage + " " + passage,
        "the end short", "item one",
    ]
    items = [(7, passage), (7, "short item"), (8, "a " * 30), (9, None), (None, "gamma"), (10, ""), (11, "Short"), (12, passage[10:] + " zz"), (7, passage)]
    return documents(spark, texts), dict(enumerate(texts)), spark.createDataFrame(items, "item_id int, text string"), [i for i in items if None not in i]


def test_odd_rows_short_items_and_edges(spark):
    docs, texts, items, rows = small_tables(spark)
    found = decontamination.find_test_items(docs, items).collect()
    assert as_sets(found) == expected(texts, rows)
    assert decontamination.find_test_items(docs.limit(0), items).collect() == []
    assert {(r.n_words > 0, len(r.spans)) for r in decontamination.find_test_items(docs, items.limit(0)).collect()} == {(True, 0), (False, 0)}


def test_items_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(terms, "BLOCK_BYTES", 20)
    docs, texts, items, rows = small_tables(spark)
    found = decontamination.find_test_items(docs, items).collect()
    assert as_sets(found) == expected(texts, rows)
    for r in found:
        assert all(a.end < b.start for a, b in zip(r.spans, r.spans[1:]))
