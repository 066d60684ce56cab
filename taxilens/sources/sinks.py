"""Writers for result tables: Parquet, headed CSV and JSON.

Writes run on the executors. Only bounded summaries are written as a single
file (``single_file=True``); trip-sized tables keep their partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write Snappy Parquet to ``path``, replacing any earlier copy."""
    writer = df.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> str:
    """Write headed CSV to ``path``, replacing any earlier copy.

    Doubles are written in full precision, NULL as an empty field and empty text
    as ``""``. Text keeps its edge spaces; quotes in it are doubled.
    ``single_file`` gathers the rows into one file and is meant for bounded
    summaries only.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", "true")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("escape", '"')
        .csv(path)
    )
    return path


def write_json(df: DataFrame, path: str, single_file: bool = True) -> str:
    """Write one JSON object per row to ``path``, replacing any earlier copy."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").json(path)
    return path


def write_all(writes: Sequence[Callable[[], object]], parallel: int = 4) -> list[object]:
    """Run independent writes as concurrent Spark jobs and wait for all of them.

    Result tables of one run are small and independent; submitting their
    jobs together keeps the executors busy instead of idling between many
    short jobs. Any failed write fails the whole call.
    """
    if len(writes) <= 1 or parallel <= 1:
        return [w() for w in writes]
    with ThreadPoolExecutor(max_workers=min(parallel, len(writes))) as pool:
        futures = [pool.submit(w) for w in writes]
        return [f.result() for f in futures]
