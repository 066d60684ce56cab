import os
import zlib

from taxilens.llm import queries, toxicity
from tests.llm.rows import documents, odd_texts, stored_documents


def test_held_out_accuracy(spark):
    sf01 = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")  # about one label in twenty is wrong by itself
    labels = {r["doc_id"]: r["toxic"] for r in stored_documents(sf01, "labels")}
    rows = queries.document_toxicity(spark, sf01).collect()
    assert len(rows) == len(stored_documents(sf01))
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    assert all(r.predicted == (r.score >= 0.5) for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in held) >= 0.95 * len(held)


#: Made up for the test: neutral filler, and insults of which some are misspelt.
FILLER = "the report shows that people in every town like to walk along river banks when weather allows it".split()


def model():
    clean = [{FILLER[(i * j) % len(FILLER)].encode() for j in range(1, 7)} for i in range(200)]
    toxic = [words | {[b"idiot", b"moron"][i % 2]} for i, words in enumerate(clean)]
    return toxicity.ToxicityModel(toxic, clean)


def test_masked_insults_are_found():
    m = model()
    for text in ["you idiot", "an IDIOT!", "i d i o t", "i.d.i.o.t", "idi*ot", "idxiot", "id1iot", "mor-on town"]:
        assert m.score(text) >= 0.5, text
    for text in ["people like to walk", "", None, "...", "123", "a b"]:
        assert m.score(text) < 0.5, text


def test_odd_rows(spark):
    docs = documents(spark, odd_texts())
    rows = docs.select(toxicity.toxicity_score(docs, model()).alias("score")).collect()
    assert len(rows) == len(odd_texts()) and all(0 <= r.score < 0.5 for r in rows)


def test_labels_of_one_class_or_none(spark):
    docs = documents(spark, ["x y", "you idiot", None])
    labels = spark.createDataFrame([(0, 1), (1, 1), (2, None)], "doc_id long, toxic int")
    assert toxicity.learn_toxicity(docs, labels).score("you idiot") < 0.5
    assert toxicity.learn_toxicity(docs, labels.limit(0)).score("you idiot") < 0.5
