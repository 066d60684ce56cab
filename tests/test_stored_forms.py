"""Inputs in other stored forms: column orders, types, odd text and empty tables."""

from __future__ import annotations

import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from taxilens.functions.timeparse import parse_trip_time
from taxilens.operators import zones
from taxilens.operators.cleaning import clean
from taxilens.plans import runs, tables
from taxilens.sources import trips
from taxilens.sources.sinks import write_csv


def test_csv_files_are_stacked_by_column_name(spark, tmp_dir):
    for name, text in {
        "a.csv": "PULocationID,DOLocationID,total_amount\n3,4,20.5\n",
        "b.csv": "total_amount,DOLocationID,PULocationID\n7.25,6,5\n",
        "c.csv": "DOLocationID\n9\n",
    }.items():
        with open(os.path.join(tmp_dir, name), "w") as out:
            out.write(text)
    rows = trips.scan_trip_folder(spark, tmp_dir, "*.csv").select("PULocationID", "DOLocationID", "total_amount").collect()
    assert {tuple(r) for r in rows} == {(3, 4, 20.5), (5, 6, 7.25), (None, 9, None)}


def test_zone_text_survives_in_both_files(spark, tmp_dir):
    rows = [(1, ' a "b" ', "", 40.7, -73.9), (2, "x,y", None, 40.8, -73.8)]
    df = spark.createDataFrame(rows, "location_id int, borough string, zone_name string, latitude double, longitude double")
    write_csv(df, f"{tmp_dir}/z.csv")
    part = next(f for f in os.listdir(f"{tmp_dir}/z.csv") if f.endswith(".csv"))
    with open(f"{tmp_dir}/z.csv/{part}") as f:
        assert f.read().splitlines()[1:] == ['1," a ""b"" ","",40.7,-73.9', '2,"x,y",,40.8,-73.8']
    runs.write_zone_mapping(zones.zone_mapping(df), f"{tmp_dir}/m.json")
    part = next(f for f in os.listdir(f"{tmp_dir}/m.json") if f.startswith("part"))
    with open(f"{tmp_dir}/m.json/{part}") as f:
        assert json.load(f)["1"]["borough"] == ' a "b" '


def test_time_text_with_a_final_newline_is_no_time(spark):
    df = spark.createDataFrame([("2023-01-05 10:11:12\n",), ("2023-01-05 10:11:12",)], "t string")
    assert [r[0] is None for r in df.select(parse_trip_time("t")).collect()] == [True, False]


def months(spark, folder, out, fmt):
    """Two months of trips as separate files; the second stores counts and zones in other types."""
    trips = tables.trips(spark, folder)
    first = F.month("tpep_pickup_datetime") == 1
    later = trips.where(~first).withColumn("passenger_count", F.col("passenger_count").cast("double"))
    for name, part in {"a": trips.where(first), "b": later.withColumn("PULocationID", F.col("PULocationID").cast("long"))}.items():
        part.coalesce(2).write.option("header", "true").format(fmt).save(f"{out}/{name}.{fmt}")
    return trips.where(F.col("tpep_pickup_datetime").isNotNull())


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_strict_run_over_files_of_other_types(spark, sf01, tmp_dir, fmt):
    strict = clean(months(spark, sf01, f"{tmp_dir}/in", fmt), "strict")
    samples = []
    for out in (f"{tmp_dir}/one", f"{tmp_dir}/two"):
        report = {r.table_name: r.row_count for r in runs.run_trip_analysis(spark, f"{tmp_dir}/in", out, f"*.{fmt}").collect()}
        assert list(report) == runs.STRICT_RESULTS and all(report.values())
        assert spark.read.parquet(f"{out}/hourly_traffic.parquet").agg(F.sum("trip_count")).first()[0] == strict.count()
        samples.append(spark.read.parquet(f"{out}/exports/clustered_sample.parquet"))
    assert "row_id" not in samples[0].columns and samples[0].exceptAll(samples[1]).isEmpty()
    total, drawn = strict.count(), samples[0].count()
    assert drawn == samples[1].count() and abs(drawn - 0.1 * total) <= 4 * (0.09 * total) ** 0.5


def test_equal_names_in_other_folders_are_drawn_apart(spark, sf001, tmp_dir):
    for month in ("m=1", "m=2"):
        os.makedirs(f"{tmp_dir}/in/{month}")
        shutil.copy(tables.table_path(sf001, "yellow_trips"), f"{tmp_dir}/in/{month}/trips.parquet")
    scan = trips.scan_trip_parquet(spark, f"{tmp_dir}/in", row_id="n")
    assert scan.select("n").distinct().count() == scan.count()


def test_written_csv_text_is_read_unchanged(spark, tmp_dir):
    # Made up for this test: text that standard CSV must quote.
    texts = ['say "hi", you', " edge ", "", None, "a,b", '"', "two\nlines", "it's", "back\\slash"]
    df = spark.createDataFrame([(i, t, i + 0.5) for i, t in enumerate(texts)], "location_id int, zone_name string, latitude double")
    write_csv(df, f"{tmp_dir}/z.csv")
    back = trips.read_any(spark, f"{tmp_dir}/z.csv")
    assert back.dtypes == df.dtypes and sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_csv_headers_need_no_spark_job_each(spark, tmp_dir):
    for i in range(5):
        with open(os.path.join(tmp_dir, f"{i}.csv"), "w") as out:
            out.write("total_amount,PULocationID\n1.5,2\n")
    spark.sparkContext.setJobGroup("headers", "")
    trips.scan_trip_folder(spark, tmp_dir, "*.csv")
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("headers")
    spark.sparkContext.setJobGroup("", "")
    assert len(jobs) <= 1
