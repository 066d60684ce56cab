import string
import zlib

from pyspark.sql import functions as F

from taxilens.llm import langid, queries
from tests.llm.rows import documents, odd_texts, stored_documents


def test_held_out_accuracy(spark, sf01):
    langs = {d["doc_id"]: d["lang"] for d in stored_documents(sf01)}
    rows = queries.document_languages(spark, sf01).collect()
    assert len(rows) == len(langs)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out]
    assert sum(r.lang_pred == langs[r.doc_id] for r in held) >= 0.97 * len(held)


def test_counts_do_not_depend_on_blocks(monkeypatch):
    text = "Été  à la mer, l'eau!" * 50
    whole = langid.count_grams(text)
    assert langid.count_grams("ab") [1].sum() == 2 + 3 + 2
    monkeypatch.setattr(langid, "BLOCK_CHARS", 21 * 10)  # cuts fall between words
    parts = langid.count_grams(text)
    assert (whole[0] == parts[0]).all() and abs(whole[1] - parts[1]).sum() <= 40


def test_odd_rows(spark):
    docs = documents(spark, odd_texts() + ["12 34", "zzz"])
    profiles = langid.LanguageProfiles({"x": langid.ranked(*langid.count_grams("one alpha beta"), 400)})
    rows = docs.select("text", langid.identify_language(docs, profiles).alias("f")).collect()
    for r in rows:
        assert (r.f.lang == langid.UNKNOWN) == (not any(c.isalpha() for c in r.text or ""))
        assert 0 <= r.f.score <= 1


def test_copies_do_not_crowd_out_texts(spark, monkeypatch):
    monkeypatch.setattr(langid, "LEARN_DOCS", 26)
    docs = documents(spark, list(string.ascii_lowercase) * 40).withColumn("lang", F.lit("x"))
    assert set(map(ord, string.ascii_lowercase)) <= set(langid.learn_profiles(docs).profiles.get("x", []))


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ["one", None])
    profiles = langid.learn_profiles(docs)  # no row has a language
    assert profiles.identify("one") == (langid.UNKNOWN, 0.0)
