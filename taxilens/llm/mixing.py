"""Mix sources to target weights by rounding fractional copy counts with the pivotal method."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from taxilens.llm.storage import cut_lineage

#: Rows rounded together in one group.
GROUP_ROWS = 400


def count_words(text: str) -> Column:
    """Number of runs of anything but white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], most_repeats: float) -> DataFrame:
    """Share the total size out to sources by weight; no target is above ``most_repeats`` times its source's size.

    ``sizes`` has one row per source with ``source`` and ``source_size``. The sources, in code point order with null
    last, take the weights in turn. What a capped source can't take goes to the others by weight: every target is
    the smaller of its cap and weight times one common level. One row per source passes through one task here.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    cap = most_repeats * F.col("source_size")
    before = W.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(W.unboundedPreceding, -1)
    everything = W.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    return (
        sizes.withColumn("weight", F.element_at(cycle, (place % len(weights) + 1).cast("int")))
        .withColumn("level", level)
        # Levels rise while sources are capped and fall after, so the highest one is where sharing settles.
        .withColumn("target", F.least(cap, F.col("weight") * F.max("level").over(everything)))
        .drop("weight", "level")
    )


def _chance(*cols: Column, seed: int) -> Column:
    """A number from 0 to 1 that depends on the given values and the seed alone."""
    return F.pmod(F.xxhash64(*cols, F.lit(seed)), F.lit(2_147_483_647)) / 2_147_483_647.0


def _settle(rows: Column, id_type: str, seed: int) -> Column:
    """Fold a group: two rows at a time share their fractions until one of them is 0 or 1; one row stays open."""
    start = F.struct(rows[0].alias("open"), F.array().cast(f"array<struct<id:{id_type},extra:int>>").alias("closed"))

    def meet(state: Column, b: Column) -> Column:
        a, closed = state["open"], state["closed"]
        both = a["part"] + b["part"]
        up = both >= 1
        # Up: one row becomes 1 and the other keeps the rest. Down: one row becomes 0 and the other holds both parts.
        a_closes = _chance(a["id"], b["id"], seed=seed) < F.when(up, (1 - b["part"]) / (2 - both)).when(
            both > 0, b["part"] / both
        ).otherwise(0.0)
        done, stays = F.when(a_closes, a["id"]).otherwise(b["id"]), F.when(a_closes, b["id"]).otherwise(a["id"])
        return F.struct(
            F.struct(
                F.when(a_closes, b["size"]).otherwise(a["size"]).alias("size"),
                stays.alias("id"),
                F.when(up, both - 1).otherwise(both).alias("part"),
            ).alias("open"),
            F.concat(closed, F.array(F.struct(done.alias("id"), up.cast("int").alias("extra")))).alias("closed"),
        )

    return F.aggregate(F.slice(rows, F.lit(2), F.size(rows)), start, meet)


def round_copies(parts: DataFrame, seed: int = 0) -> DataFrame:
    """Round each row's fraction ``part`` to 0 or 1 so that the sums per ``source`` hardly change.

    ``parts`` has ``id``, ``source``, ``size`` and ``part``. Groups of rows of one source and of like size are folded
    in parallel; each leaves one open row, and the open rows form the next, much smaller, level until every source
    has one. Returns ``id`` and ``extra``.
    """
    id_type = parts.schema["id"].dataType.simpleString()
    closed, level = [], 0
    while True:
        # Like sizes meet first, so that what is passed on stands for as many words as what is given up.
        band = F.floor(F.log2(F.col("size") + 1) * (4 if level == 0 else 0)).cast("int")
        rows = parts.withColumn("band", band)
        counts = rows.groupBy("source", "band").count().withColumn("groups", F.ceil(F.col("count") / GROUP_ROWS))
        counts = counts.select(F.col("source").alias("_source"), F.col("band").alias("_band"), "groups")
        grouped = (
            rows.join(counts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("band") == F.col("_band")))
            .withColumn("group", F.pmod(F.xxhash64("id", F.lit(seed + level)), F.col("groups")))
            .groupBy("source", "band", "group")
            .agg(F.sort_array(F.collect_list(F.struct("size", "id", "part"))).alias("rows"))
            .select("source", _settle(F.col("rows"), id_type, seed).alias("fold"))
        )
        grouped = cut_lineage(grouped)
        closed.append(grouped.select(F.explode("fold.closed").alias("row")).select("row.*"))
        parts = grouped.select("source", "fold.open.*")
        level += 1
        if parts.groupBy("source").count().filter("count > 1").isEmpty():
            last = (_chance(F.col("id"), seed=seed + 1) < F.col("part")).cast("int")
            return reduce(DataFrame.union, closed, parts.select("id", last.alias("extra")))


def mix_sources(
    docs: DataFrame,
    weights: list[float],
    most_repeats: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often to take each document so that every source reaches its share of the words.

    Returns the id, ``size`` (words), ``source_size``, ``target`` (both of its source), ``copies`` and ``taken``
    (copies times size). A null source is a source of its own; null and empty texts have no words. Sources without
    words take nothing. The same rows and seed give the same result, however they are partitioned.
    """
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), count_words(text_col).alias("size"))
    sized = cut_lineage(sized)
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats)
    targets = cut_lineage(targets.withColumnRenamed("source", "_source"))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    wanted = (
        sized.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source")
        .withColumn("whole", F.floor(share).cast("int"))
        .withColumn("part", share - F.col("whole"))
    )
    extra = round_copies(wanted.filter("part > 0").select("id", "source", "size", "part"), seed)
    copies = F.col("whole") + F.coalesce("extra", F.lit(0))
    return wanted.join(extra, "id", "left").select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        F.col("target").cast("double").alias("target"),
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )
