"""Trip clustering on standardised distance, duration and total.

The features are standardised with one global aggregate (a mean and a sample
standard deviation per component; the six numbers come back to the Spark driver).
Starting centres come from a weighted summary of all trips. Exact Lloyd steps
then run until no trip changes its cluster, so every trip ends at its nearest
cluster mean and every cluster mean is the mean of all its members. Most steps
only look at the trips near a border, so the number of full passes stays small
however large the input. Clusters are numbered by ascending mean total.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.operators.summaries import in_order

FEATURES = ["trip_distance", "trip_duration_minutes", "total_amount"]


def assemble_features(trips: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The clustering feature vector ``[distance, duration, total]`` as an array column."""
    keep = [] if keep is None else keep
    return trips.select(*keep, F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"))


def feature_moments(features: DataFrame, width: int = len(FEATURES)) -> list[tuple[float, float]]:
    """Per-component (mean, sample standard deviation) over all rows."""
    return feature_stats(features, width)[0]


def feature_stats(features: DataFrame, width: int = len(FEATURES)) -> tuple[list[tuple[float, float]], int]:
    """Per-component (mean, sample standard deviation) and the row count, in one pass."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for j in range(width):
        x = F.col("features")[j]
        aggs += [F.avg(x).alias(f"m{j}"), F.stddev_samp(x).alias(f"s{j}")]
    row = features.agg(*aggs).first()
    return [(row[f"m{j}"], row[f"s{j}"]) for j in range(width)], row["n"]


def scale_features(features: DataFrame, moments: list[tuple[float, float]] | None = None) -> DataFrame:
    """Add ``scaled_features``: (x - mean) / sample sd per component; 0 where the sd is 0."""
    moments = feature_moments(features) if moments is None else moments
    parts = []
    for j, (m, s) in enumerate(moments):
        x = F.col("features")[j]
        if m is None or s is None or s == 0:
            parts.append(F.when(x.isNotNull(), F.lit(0.0)))
        else:
            parts.append((x - F.lit(m)) / F.lit(s))
    return features.withColumn("scaled_features", F.array(*parts))


def nearest_centre(scaled: str | Column, centres: list[list[float]]) -> Column:
    """Id of the centre at least Euclidean distance; ties go to the lower id."""
    v = F.col(scaled) if isinstance(scaled, str) else scaled
    candidates = []
    for cid, centre in enumerate(centres):
        d2 = None
        for j, cj in enumerate(centre):
            term = F.pow(v[j] - F.lit(float(cj)), 2)
            d2 = term if d2 is None else d2 + term
        candidates.append(F.struct(d2.alias("d2"), F.lit(cid).alias("id")))
    return F.array_min(F.array(*candidates))["id"].cast("int")


def assign_clusters(scaled: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Every row with ``prediction``, the id of its nearest given centre in scaled space."""
    return scaled.withColumn("prediction", nearest_centre("scaled_features", centres))


#: Cells per unit of a standardised feature near its mean; further out they widen.
CELLS_PER_UNIT = 8
#: Draws of starting centres among the cells.
STARTS = 16
#: Rows near a border between clusters that are settled on the Spark driver at most, 24 bytes each.
MOST_BORDER_ROWS = 50_000
#: Full passes after which clusters that still move are an error.
MOST_PASSES = 1_000


def _weighted_means(rows: np.ndarray, weights: np.ndarray, nearest: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per cluster its weight and the weighted sum of its rows."""
    sums = np.stack([np.bincount(nearest, weights * column, minlength=k) for column in rows.T], axis=1)
    return np.bincount(nearest, weights, minlength=k), sums


def _nearest(rows: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    apart = ((rows[:, None, :] - centres) ** 2).sum(axis=2)
    nearest = apart.argmin(axis=1)
    return nearest, apart[np.arange(len(rows)), nearest]


def starting_centres(scaled: DataFrame, k: int, seed: int) -> np.ndarray | None:
    """Centres fitted to a coarse summary of all rows; None for an empty table.

    One aggregate counts and averages the rows of each cell of a grid, which is fine near the mean and coarse far out, so
    cells are few however many rows there are. k-means runs on the weighted cells from several starts; the cheapest fit
    is returned. A vector repeated many times only makes its cell heavier.
    """
    v = F.col("scaled_features")
    cells = [F.rint(F.asinh(v[j]) * CELLS_PER_UNIT).cast("int") for j in range(len(FEATURES))]
    found = scaled.groupBy(*cells).agg(F.count(F.lit(1)), *[F.avg(v[j]) for j in range(len(FEATURES))]).collect()
    if not found:
        return None
    found = np.array([r[len(FEATURES):] for r in sorted(found)], dtype=float)
    weights, rows = found[:, 0], found[:, 1:]
    random, fits = np.random.default_rng(seed), []
    for _ in range(STARTS):
        centres = rows[random.choice(len(rows), p=weights / weights.sum())][None, :]
        while len(centres) < k:
            chance = _nearest(rows, centres)[1] * weights
            centres = np.vstack((centres, rows[random.choice(len(rows), p=chance / chance.sum() if chance.any() else None)]))
        before = None
        while True:
            nearest, apart = _nearest(rows, centres)
            if before is not None and (nearest == before).all():
                break
            before = nearest
            held, sums = _weighted_means(rows, weights, nearest, k)
            centres = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], centres)
        fits.append(((apart * weights).sum(), centres.tolist()))
    return np.array(min(fits)[1])


def with_margins(scaled: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Scaled rows with their nearest centre ``at`` and ``margin``, how much farther away the second nearest is."""
    v = F.col("scaled_features")
    apart = F.sort_array(F.array(*[F.sqrt(sum(F.pow(v[j] - float(x), 2) for j, x in enumerate(c))) for c in centres]))
    return scaled.select(
        "scaled_features",
        nearest_centre("scaled_features", centres).alias("at"),
        (apart[1] - apart[0] if len(centres) > 1 else F.lit(float("inf"))).alias("margin"),
    )


def fit_centres(scaled: DataFrame, k: int = 3, seed: int = 42) -> list[list[float]]:
    """k-means centres in scaled space, by ascending mean of the last feature (the total); empty clusters come last.

    Every row counts, and at the end each is nearest to the mean of its cluster. A pass over all rows adds up each
    cluster and finds how far centres may move before more than ``MOST_BORDER_ROWS`` rows could change their cluster.
    Only these rows, which lie near a border, are looked at until the centres rest or have moved that far. A few full
    passes are enough that way, however large the table.
    """
    centres = starting_centres(scaled, k, seed)
    if centres is None:
        return [[0.0] * len(FEATURES) for _ in range(k)]
    width, v = len(FEATURES), F.col("scaled_features")
    for _ in range(MOST_PASSES):
        placed = with_margins(scaled, centres.tolist())
        # A centre that moves by x changes a row's distance by x at most, so a row may change if its margin is up to 2 x.
        steps = [4.0 * 2.0**-i for i in range(40)]
        counts = [F.count_if(F.col("margin") <= 2 * step).alias(f"near{i}") for i, step in enumerate(steps)]
        sums = [F.sum(F.when(F.col("at") == c, v[j])).alias(f"s{c}_{j}") for c in range(k) for j in range(width)]
        held = [F.count_if(F.col("at") == c).alias(f"n{c}") for c in range(k)]
        found = placed.agg(*counts, *sums, *held).first()
        reach = next((step for i, step in enumerate(steps) if found[f"near{i}"] <= MOST_BORDER_ROWS), 0.0)
        rows = placed.filter(F.col("margin") <= 2 * reach).select("scaled_features", "at").collect() if reach else []
        border = np.array([r[0] for r in rows], dtype=float).reshape(-1, width)
        at, ones = np.array([r[1] for r in rows], dtype=int), np.ones(len(rows))
        inner = _weighted_means(border, ones, at, k)
        held = np.array([found[f"n{c}"] for c in range(k)], dtype=float) - inner[0]
        sums = np.array([[found[f"s{c}_{j}"] or 0.0 for j in range(width)] for c in range(k)]) - inner[1]
        begun = now = centres
        while True:
            more = _weighted_means(border, ones, at, k)
            total = held + more[0]
            now = np.where(total[:, None] > 0, (sums + more[1]) / np.maximum(total, 1)[:, None], now)
            moved = np.sqrt(((now - begun) ** 2).sum(axis=1)).max()
            if moved > reach:
                break
            before, at = at, _nearest(border, now)[0]
            if (at == before).all():
                break
        centres = now
        if moved <= max(reach, 1e-12):
            order = sorted(range(k), key=lambda c: (total[c] == 0, centres[c][-1], c))
            return centres[order].tolist()
    raise RuntimeError(f"clusters still change after {MOST_PASSES} passes")


def cluster_trips(trips: DataFrame, k: int = 3, seed: int = 42, keep: list[str] | None = None,
                  moments: list[tuple[float, float]] | None = None) -> DataFrame:
    """Cleaned trips with ``prediction`` 0..k-1, clusters numbered by ascending mean total.

    Returns the three raw features, any ``keep`` columns and ``prediction``.
    The fitting passes read persisted ``trips`` as they are. Of other trips,
    only the feature arrays are persisted for these passes (not the kept
    columns), and they are released once the final assignment is planned.
    """
    keep = [c for c in (keep or []) if c not in FEATURES]
    features = assemble_features(trips, keep)
    if moments is None:
        # Callers that already aggregated the trips pass them in and save a pass.
        moments, _ = feature_stats(features)
    scaled = scale_features(features.select("features"), moments)
    held = trips.storageLevel.useMemory or trips.storageLevel.useDisk
    if not held:
        scaled.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centres = fit_centres(scaled, k, seed)
        # The returned plan re-derives the scaled rows from the input, so it
        # stays valid after the cache is released and survives lost executors.
        final = assign_clusters(scale_features(features, moments), centres)
        return final.select(
            *[F.col("features")[j].alias(name) for j, name in enumerate(FEATURES)], *keep, "prediction"
        )
    finally:
        if not held:
            scaled.unpersist()


def cluster_stats(clustered: DataFrame) -> DataFrame:
    """Per cluster: trip count and mean distance, total and duration; cluster order."""
    return (
        clustered.groupBy("prediction")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.avg("trip_distance").alias("avg_distance"),
            F.avg("total_amount").alias("avg_fare"),
            F.avg("trip_duration_minutes").alias("avg_duration"),
        )
        .transform(lambda t: in_order(t, "prediction"))
    )


def within_cluster_ss(scaled_assigned: DataFrame, centres: list[list[float]]) -> float:
    """Sum of squared scaled distances of rows to their assigned centre."""
    expr = None
    for cid, centre in enumerate(centres):
        d2 = sum((F.pow(F.col("scaled_features")[j] - F.lit(float(c)), 2) for j, c in enumerate(centre)), F.lit(0.0))
        expr = F.when(F.col("prediction") == cid, d2) if expr is None else expr.when(F.col("prediction") == cid, d2)
    return scaled_assigned.agg(F.sum(expr)).first()[0] or 0.0
