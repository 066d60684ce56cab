"""Scans of trip, extract, ride and zone tables into their canonical schemas."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilens.functions.timeparse import parse_trip_time
from taxilens.sources.folders import first_line, glob_entries, leaf_files
from taxilens.schema import EXTRACT_SCHEMA, RIDE_SCHEMA, TRIP_SCHEMA, ZONE_SCHEMA

SUPPORTED_SUFFIXES = (".parquet", ".csv")


def _paths(path: str | Iterable[str]) -> list[str]:
    return [path] if isinstance(path, str) else list(path)


def _cast_to(col: Column, source: T.DataType, target: T.DataType) -> Column:
    """Cast one column to the canonical type.

    Text times go through the strict trip-time parser; zone-aware timestamps
    are turned into wall-clock values; numbers use ``try_cast`` so a bad value
    becomes NULL instead of failing the whole scan.
    """
    if isinstance(target, T.TimestampNTZType):
        if isinstance(source, T.StringType):
            return parse_trip_time(col)
        if isinstance(source, (T.TimestampType, T.DateType, T.TimestampNTZType)):
            return col.cast(target)
        return col.try_cast(target)
    if source == target:
        return col
    if isinstance(source, T.StringType):
        text = F.trim(col)
        if isinstance(target, (T.IntegerType, T.LongType, T.ShortType)):
            # Whole numbers written with a decimal point ("2.0", as many CSV
            # writers print integer columns that hold NULLs) keep their value.
            number = text.try_cast("double")
            whole = F.when(number == F.floor(number), number.try_cast(target))
            return F.coalesce(text.try_cast(target), whole)
        return text.try_cast(target)
    return col.try_cast(target)


def conform(df: DataFrame, schema: T.StructType, fill_missing: bool = True,
            extra: dict[str, Column] | None = None) -> DataFrame:
    """Select ``schema``'s columns in order and types, then ``extra`` ones; others are dropped.

    Absent columns are NULL, or left out when ``fill_missing`` is false (for
    jobs that skip work whose input columns are absent).
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(_cast_to(F.col(f"`{field.name}`"), present[field.name], field.dataType).alias(field.name))
        elif fill_missing:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols, *[c.alias(name) for name, c in (extra or {}).items()])


def _file_row_id(paths: list[str]) -> Column:
    """A number for each row of a Parquet scan: a hash of its file's path below the input folder and its place there."""
    folder = paths[0].rstrip("/").split("/")[-2:-1]
    path = F.col("_metadata.file_path")
    below = F.substring_index(path, f"/{folder[0]}/", -1) if folder and folder[0] else path
    return F.xxhash64(below, F.col("_metadata.row_index"))


def _with_copy_id(df: DataFrame, row_id: str) -> DataFrame:
    """Rows without a place in a file, each numbered by a hash of its values and its number among equal rows."""
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    copies = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    return copies.select(*df.columns, F.xxhash64(*df.columns, "_copy").alias(row_id))


def scan_trip_parquet(spark: SparkSession, path: str | Iterable[str], row_id: str | None = None) -> DataFrame:
    """Trip Parquet files into the canonical 18-column trip schema.

    One row per stored row; nothing is filtered. Columns of another numeric or
    timestamp type are cast, missing columns are NULL, extra ones dropped.
    A path that does not exist fails the scan. ``row_id`` names a further column
    with a number that stays the same for a stored row from scan to scan.

    Files are read together with their schemas merged. When files disagree
    on a column's type (a count stored as integer in one month and as a
    double in the next), they are read in groups of one schema each, every
    group is cast to the canonical schema, and the groups are stacked.
    """
    paths = _paths(path)
    number = {row_id: _file_row_id(paths)} if row_id else {}
    try:
        merged = spark.read.option("mergeSchema", "true").parquet(*paths)
    except Exception as exc:  # only a schema-merge conflict takes the grouped path
        if "CANNOT_MERGE_SCHEMAS" not in str(exc) and "Failed merging schema" not in str(exc):
            raise
        return _scan_by_schema(spark, paths, number)
    return conform(merged, TRIP_SCHEMA, extra=number)


def _scan_by_schema(spark: SparkSession, paths: list[str], number: dict[str, Column]) -> DataFrame:
    """Read files grouped by their own schema, conform each group, stack the groups by name.

    There are as many groups (and scans in the plan) as distinct file schemas,
    not as files.
    """
    groups = _grouped(spark, paths, lambda f: spark.read.parquet(f).schema.simpleString())
    parts = [conform(spark.read.parquet(*files), TRIP_SCHEMA, extra=number) for files in groups]
    return reduce(DataFrame.unionByName, parts)


def _grouped(spark: SparkSession, paths: list[str], shape: Callable[[str], str]) -> list[list[str]]:
    """The files under ``paths`` grouped by ``shape``, which is looked up for many files at a time."""
    files = [f for p in paths for f in leaf_files(spark, p)]
    groups: dict[str, list[str]] = {}
    with ThreadPoolExecutor(max_workers=16) as pool:
        for name, file_path in zip(pool.map(shape, files), files, strict=True):
            groups.setdefault(name, []).append(file_path)
    return [members for _, members in sorted(groups.items())]


def _read_csv(spark: SparkSession, paths: list[str], infer_schema: bool = False, multi_line: bool = False) -> DataFrame:
    """Headed CSV files stacked by column name; a quote inside quoted text is doubled.

    Spark takes one header for all files of a read, so files are read in one
    group per distinct header. Fields stay text unless ``infer_schema`` is set.
    Quoted line breaks need ``multi_line``, which reads each file in one task.
    """
    reader = spark.read.option("header", "true").option("inferSchema", str(infer_schema).lower()).option("escape", '"')
    # An empty field is read as this value and so as NULL; quoted empty text is not, and stays text.
    reader = reader.option("multiLine", str(multi_line).lower()).option("nullValue", "\u0000")
    groups = _grouped(spark, paths, lambda f: first_line(spark, f))
    if not groups:
        return reader.csv(paths)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [reader.csv(files) for files in groups])


def scan_trip_csv(spark: SparkSession, path: str | Iterable[str], infer_schema: bool = False,
                  row_id: str | None = None) -> DataFrame:
    """Headed trip CSV into the canonical schema, matched by header name.

    By default every field is read as text and cast to the declared type
    (times through the strict trip-time rule); ``infer_schema`` lets Spark
    guess the types first, which costs an extra pass over the files.
    ``row_id`` is as for :func:`scan_trip_parquet`; for CSV it costs a shuffle.
    """
    trips = conform(_read_csv(spark, _paths(path), infer_schema), TRIP_SCHEMA)
    return _with_copy_id(trips, row_id) if row_id else trips


def scan_trip_folder(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                     row_id: str | None = None) -> DataFrame:
    """Every trip file in ``folder`` matching ``pattern``, stacked by column name.

    Parquet and CSV are chosen by suffix; any other suffix fails the scan, as
    does a pattern that matches nothing. All matching files are read; an
    entry may also be a folder of part files, as Spark writers produce.
    Only the entry names reach the Spark driver; the rows are read by the tasks.
    ``row_id`` is as for :func:`scan_trip_parquet`.
    """
    files = glob_entries(spark, folder, pattern)
    if not files:
        raise FileNotFoundError(f"no file in {folder} matches {pattern!r}")
    unsupported = [p for p in files if not p.lower().endswith(SUPPORTED_SUFFIXES)]
    if unsupported:
        raise ValueError(f"unsupported trip file format: {unsupported[:5]}")
    parts = []
    parquet = [p for p in files if p.lower().endswith(".parquet")]
    csv = [p for p in files if p.lower().endswith(".csv")]
    # CSV text is read by header name, never positionally.
    if parquet:
        parts.append(scan_trip_parquet(spark, parquet, row_id))
    if csv:
        parts.append(scan_trip_csv(spark, csv, row_id=row_id))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def scan_trip_extract(spark: SparkSession, path: str | Iterable[str], fmt: str = "parquet",
                      infer_schema: bool = False) -> DataFrame:
    """The narrow trip extract with its time text parsed into timestamps.

    Times pass the strict trip-time rule or become NULL; numbers keep their
    values (NaN stays NaN); every row is kept. CSV input is read with the
    declared schema unless ``infer_schema`` is asked for.
    """
    paths = _paths(path)
    if fmt == "csv":
        raw = _read_csv(spark, paths, infer_schema)
    else:
        raw = spark.read.parquet(*paths)
    return conform(raw, EXTRACT_SCHEMA)


def read_rides(spark: SparkSession, path: str | Iterable[str]) -> DataFrame:
    """Rides with coordinates and fares in the canonical ride schema."""
    return conform(spark.read.parquet(*_paths(path)), RIDE_SCHEMA)


def read_zones(spark: SparkSession, path: str | Iterable[str]) -> DataFrame:
    """The processed zone dimension in storage order."""
    return conform(spark.read.parquet(*_paths(path)), ZONE_SCHEMA)


def read_any(spark: SparkSession, path: str) -> DataFrame:
    """Read one result or zone table by suffix: Parquet, or headed CSV with inferred types."""
    if path.rstrip("/").lower().endswith(".csv"):
        return _read_csv(spark, [path], infer_schema=True, multi_line=True)
    return spark.read.parquet(path)


def scan_zones(spark: SparkSession, candidates: Iterable[str]) -> DataFrame:
    """The first readable, non-empty zone file among ``candidates``, as stored.

    Candidates are tried in order; one that is missing, unreadable or empty
    is passed over. When none qualifies the scan fails - zones are never
    made up.
    """
    problems = []
    for path in candidates:
        try:
            df = read_any(spark, path)
            if not df.isEmpty():
                return df
            problems.append(f"{path}: empty")
        except Exception as exc:  # a missing or corrupt candidate is skipped
            problems.append(f"{path}: {type(exc).__name__}")
    raise FileNotFoundError("no readable zone file: " + "; ".join(problems))
