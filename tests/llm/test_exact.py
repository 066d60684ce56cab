import hashlib
import os
import re
from collections import defaultdict

import pytest

from taxilens.llm import exact, queries
from tests.llm.rows import documents, odd_texts, stored_documents


def expected(texts: dict) -> dict:
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(i)
    out = {}
    for same, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        out |= {i: (keep, len(ids), i == keep, hashlib.sha256(same.encode()).hexdigest()) for i in ids}
    return out


def test_groups_of_odd_rows(spark):
    texts = odd_texts() + ["x" * 400 + str(i % 3) for i in range(30)]  # long shared prefixes
    rows = exact.exact_duplicates(documents(spark, texts)).collect()
    want = expected(dict(enumerate(texts)))
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == {i: w[:3] for i, w in want.items()}
    assert len(rows) == len(texts)


def test_empty_table(spark):
    assert exact.exact_duplicates(documents(spark, ["a"]).limit(0)).collect() == []


def test_dropping_keeps_columns(spark):
    docs = documents(spark, odd_texts())
    kept = exact.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, w in expected(dict(enumerate(odd_texts()))).items() if w[2]}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_documents(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = queries.exact_copies(spark, path).collect()
    want = expected({d["doc_id"]: d["text"] for d in stored_documents(path)})
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == want
