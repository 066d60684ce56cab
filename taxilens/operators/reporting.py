"""Run reports: per-table row and column counts with the first rows as JSON."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NamedTable = tuple[str, DataFrame, Sequence[Column]]


def table_report(name: str, df: DataFrame, order: Sequence[Column], sample: int = 3) -> DataFrame:
    """One report row: ``table_name``, ``row_count``, ``column_count``, ``sample_rows``.

    ``sample_rows`` holds the first ``sample`` rows in the table's defined
    order, each as a JSON object of column name to value.
    """
    head = df.orderBy(*order).limit(sample)
    ranked = head.withColumn("pos", F.row_number().over(Window.orderBy(*order))).select(
        "pos", F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("j")
    )
    samples = ranked.agg(F.array_sort(F.collect_list(F.struct("pos", "j"))).alias("s")).select(
        F.transform("s", lambda x: x["j"]).alias("sample_rows")
    )
    counts = df.agg(F.count(F.lit(1)).alias("row_count"))
    one = F.lit(1).alias("_one")
    return (
        counts.select("*", one)
        .join(samples.select("*", one), "_one")
        .select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"),
            "sample_rows",
        )
    )


def result_report(tables: Sequence[NamedTable], sample: int = 3) -> DataFrame:
    """One report row per named table, in the given table order."""
    parts = [table_report(name, df, order, sample) for name, df, order in tables]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def table_counts(tables: Sequence[tuple[str, DataFrame]], row_counts: Mapping[str, int] | None = None) -> DataFrame:
    """``table_name``, ``row_count``, ``column_count`` per named table.

    Tables whose rows are already known from ``row_counts`` are not read.
    """
    known = row_counts or {}
    parts = []
    for name, df in tables:
        if name in known:
            counted = df.sparkSession.range(0, 1, 1, 1).select(F.lit(known[name]).cast("bigint").alias("row_count"))
        else:
            counted = df.agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(counted.select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
