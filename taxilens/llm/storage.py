"""Intermediate results that outlive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.session import run_folder, shared_root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and read it from the session's shared checkpoint folder from then on."""
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table of its own and read back, so that Spark knows its size when it plans a join."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_totals(rows: DataFrame, totals: DataFrame, key: str | list[str], size: str) -> DataFrame:
    """``rows`` joined with one row of ``totals`` per ``key``; ``size`` is the number of rows that have the key.

    Keys with more rows than an average task are sent to the rows instead of gathering these in one task. There are
    always fewer such keys than tasks.
    """
    average = rows.count() // int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    often = F.broadcast(totals.filter(F.col(size) > average))
    others = rows.join(often.select(key), key, "left_anti").join(totals.filter(F.col(size) <= average), key)
    return rows.join(often, key).unionByName(others)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The given column names, each lengthened until ``df`` has no such column."""
    taken, free = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        free.append(name)
    return free
