from collections import Counter

import corpus_pipeline
from taxilens.llm import queries
from tests.llm.rows import documents, odd_texts, stored_documents


def test_each_stage_works_on_what_the_last_one_kept(spark, sf01):
    docs = queries.table(spark, sf01, "documents")
    stored = {d["doc_id"]: d for d in stored_documents(sf01)}
    columns, before = docs.columns, set(stored)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf01).checkpoint()
        rows = docs.collect()
        assert docs.columns == columns and all(r.text == stored[r.doc_id]["text"] for r in rows), name
        ids = Counter(r.doc_id for r in rows)
        assert set(ids) <= before and max(ids.values()) <= (3 if name == "mix sources" else 1)
        before = set(ids)
    encoded = corpus_pipeline.run(spark, sf01).collect()
    assert sum(ids.values()) == len(encoded) and {r.doc_id for r in encoded} == before
    codec = queries.default_codec()
    assert all(codec.decode(bytes(r.ids)).decode() == stored[r.doc_id]["text"] for r in encoded)


def test_stages_take_odd_rows_and_empty_tables(spark, sf001):
    texts = odd_texts()
    for docs in (documents(spark, texts, ["a", None, "b"] * 4), documents(spark, texts).limit(0)):
        rows, stored = docs.count(), dict(enumerate(texts))
        for _, stage in corpus_pipeline.STAGES[:-1]:
            found = stage(spark, docs, sf001)
            assert found.columns == docs.columns
            assert all(r.text == stored[r.doc_id] for r in found.collect())
        encoded = corpus_pipeline.encode(spark, docs, sf001).collect()
        assert len(encoded) == rows and all(r.n_tokens == 0 for r in encoded if not stored[r.doc_id])
