"""Exact duplicates found by progressive refinement: length, then prefix hash, then full hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.llm.storage import cut_lineage, join_totals

#: Characters of the normalised text that the second step compares.
PREFIX_CHARS = 256


def without_spaces(text: str) -> Column:
    """The text without white space (``[\\x20\\x09-\\x0D]``); a null text counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", "")


def _with_partner(rows: DataFrame, key: list[str]) -> DataFrame:
    """The ``rows`` whose ``key`` others have too."""
    shared = cut_lineage(rows.groupBy(key).agg(F.count("*").alias("n")).filter("n > 1"))
    return cut_lineage(join_totals(rows, shared, key, "n").drop("n"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group rows whose texts differ in white space at most.

    Returns one row per input row: the id, ``keep_id`` (of equal texts the one with the most characters as stored,
    then the smallest id), ``group_size`` and ``kept``. Null texts count as empty, and all empty texts are equal.
    Ids must be unique and not null. Other columns are ignored.

    Rows are first told apart by length and by the hash of a prefix. Only rows that still have a partner are read
    in full and hashed, so most of a corpus is never compared whole. Groups are built from ids and hashes with
    partial aggregation, so a text that makes up much of the corpus costs one row per task.
    """
    text = without_spaces(text_col)
    rows = docs.select(
        F.col(id_col).alias("id"), F.length(text).alias("size"), F.xxhash64(F.substring(text, 1, PREFIX_CHARS)).alias("head")
    )
    rows = cut_lineage(rows)
    suspects = _with_partner(_with_partner(rows, ["size"]), ["size", "head"]).select("id")

    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("_text")).join(suspects, "id", "left_semi")
    full = read.select(
        "id",
        F.sha2(without_spaces("_text"), 256).alias("hash"),
        F.coalesce(F.length("_text"), F.lit(0)).alias("stored"),
    )
    full = cut_lineage(full)
    groups = (
        full.groupBy("hash")
        .agg(F.min(F.struct((-F.col("stored")).alias("less"), F.col("id").alias("keep"))).alias("best"), F.count("*").alias("n"))
        .filter("n > 1")
        .select("hash", F.col("best.keep").alias("keep_id"), F.col("n").alias("group_size"))
    )
    copies = join_totals(full.select("id", "hash"), cut_lineage(groups), "hash", "group_size").drop("hash")
    keep = F.coalesce("keep_id", "id")
    return rows.select("id").join(copies, "id", "left").select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (keep == F.col("id")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`exact_duplicates` keeps, with all their columns."""
    return docs.join(exact_duplicates(docs, id_col, text_col).filter("not kept").select(id_col), id_col, "left_anti").select(*docs.columns)
