"""Prepare a training corpus from the table ``documents``: clean, de-duplicate, mix and encode it.

Each stage is a function of ``(spark, docs, data_dir)``. Its result is written to the session's shared folder and read
back as the next stage's documents, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.llm import bpe, exact, jaccard, mixing, queries, toxicity
from taxilens.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from the labelled ones, doesn't reject; null texts stay."""
    return docs.filter(toxicity.toxicity_score(docs, queries.learnt_toxicity(spark, data_dir)) < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that differs in white space at most."""
    return exact.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, at least 80 % the same."""
    return jaccard.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for: none, one or several rows each."""
    copies = mixing.mix_sources(docs, queries.SOURCE_WEIGHTS).filter("copies > 0")
    # One row per copy, with the id alone, so that no name can clash with a column of the documents.
    copies = copies.select("doc_id", F.sequence(F.lit(1), F.col("copies").cast("int")).alias("copy")).select("doc_id", F.explode("copy")).select("doc_id")
    return docs.join(copies, "doc_id").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers, and their number; none for null texts."""
    ids = bpe.encode_column(docs, queries.default_codec(), "text")
    return docs.select("doc_id", "source", ids.alias("ids")).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the encoded corpus."""
    docs, folder = queries.table(spark, data_dir, "documents"), run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
