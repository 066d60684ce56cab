"""Text-corpus queries: each takes ``(spark, data_dir)`` and covers its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.llm import (
    bpe, decontamination, divergence, exact, jaccard, langid, lexical, licenses, linededup, mixing, pseudonyms, topk, toxicity,
)
from taxilens.plans.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
BASE_NOTICES = ("cc-by", "gpl", "reserved")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def default_codec() -> bpe.BytePairCodec:
    """The codec of the rank file in the folder that TOKENIZER_DIR names."""
    return bpe.BytePairCodec(bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


def held_out() -> Column:
    """True for the fifth of documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 vectors of highest integer inner product for every hundredth vector."""
    rows = topk.sparse_vectors(table(spark, data_dir, "embeddings"), "vec_id", "embedding", scale=1024)
    found = topk.exact_top_k(rows.filter(F.col("id") % 100 == 0), rows, k=10)
    return found.withColumnRenamed("id", "vec_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones that aren't held out."""
    docs = table(spark, data_dir, "documents")
    profiles = langid.learn_profiles(docs.filter(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), langid.identify_language(docs, profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def learnt_toxicity(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model of the labelled documents that aren't held out."""
    labels = table(spark, data_dir, "labels").filter(~held_out())
    return toxicity.learn_toxicity(table(spark, data_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learnt from the labelled ones that aren't held out."""
    docs = table(spark, data_dir, "documents")
    score = toxicity.toxicity_score(docs, learnt_toxicity(spark, data_dir))
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again; token count and hashes of ids and decoded bytes."""
    docs, codec = table(spark, data_dir, "documents"), default_codec()
    return docs.select("doc_id", bpe.round_trip_column(docs, codec, "text").alias("coded")).select("doc_id", "coded.*").select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def private_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms of the same format."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, os.environ.get("PSEUDONYM_KEY", "example key"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that stand in an earlier place."""
    return linededup.drop_repeated_runs(table(spark, data_dir, "documents").select("doc_id", "text"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 90 % the same."""
    return jaccard.near_duplicates(table(spark, data_dir, "documents"), shingle=3, percent=90)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents equal but for white space, with the hash of each text without it."""
    docs = table(spark, data_dir, "documents")
    hashes = docs.select("doc_id", F.sha2(exact.without_spaces("text"), 256).alias("text_sha256"))
    return exact.exact_duplicates(docs).join(hashes, "doc_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words to take from each document so that sources meet their weights."""
    return mixing.mix_sources(table(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices per document: exact places of the base phrases, and labels of misspelt ones too."""
    docs = licenses.scan_notices(table(spark, data_dir, "documents")).select("doc_id", "notices.*")
    base = F.filter("found", lambda m: (m["edits"] == 0) & m["label"].isin(*BASE_NOTICES))
    sure = F.transform("found", lambda m: F.greatest(F.lit(0.0), 1 - m["edits"] / 10))
    names = lambda c: F.array_join(F.array_sort(F.array_distinct(F.transform(c, lambda m: m["label"]))), ",")
    return docs.withColumn("base", base).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(F.transform("base", lambda m: m["first_word"])).alias("first_word"),
        F.array_max(F.transform("base", lambda m: m["first_word"])).alias("last_word"),
        names(F.col("base")).alias("base_labels"),
        names(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(sure), F.lit(0.0)).alias("score"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in passages of ten words which benchmark items also hold."""
    found = decontamination.find_test_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart."""
    return divergence.source_divergence(table(spark, data_dir, "documents"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 documents that match each benchmark item best."""
    return lexical.search_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
