"""Quarantine table, rejections per delivered file and landing lag.

All rows here are made up for the tests.
"""

import datetime as dt
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from datasets import data_dir
from fixtures import D, raw_frame, raw_row
from tripflow.jobs import raw_trips as R
from tripflow.operators.cleaning import clean_trips
from tripflow.operators.enrich import enrich_trips
from tripflow.operators.rejects import rejected_trips, rejections_by_file
from tripflow.sources import landing as L
from tripflow.sources.raw import read_table

F1, F2 = "cab_trips_2024-01_a.parquet", "cab_trips_2024-01_b.parquet"


def _files_sample(spark):
    fast = {"trip_distance": 499.0, "tpep_dropoff_datetime": D(2024, 1, 15, 11, 0)}
    rows = [
        raw_row(source_file=F2),  # copy of one trip in the later file
        raw_row(source_file=F1),  # the same trip twice in the earlier file
        raw_row(source_file=F1),
        raw_row(source_file=F2, **fast),  # a trip at 499 mph, once in each file
        raw_row(source_file=F1, **fast),
        raw_row(source_file=F2, fare_amount=-1.0),
        raw_row(source_file=F1, PULocationID=None),
    ]
    return raw_frame(spark, rows)


def test_rejections_by_file_attribute_copies_to_first_file(spark):
    got = {(r["source_file"], r["reason"]): (r["rejected_rows"], r["file_rows"])
           for r in rejections_by_file(_files_sample(spark)).collect()}
    assert got == {
        (F1, "duplicate"): (1, 4),
        (F1, "speed"): (1, 4),
        (F1, "required"): (1, 4),
        (F2, "duplicate"): (2, 3),
        (F2, "amounts"): (1, 3),
    }


def test_rejections_by_file_add_up_to_rejected_rows(spark):
    raw = read_table(spark, data_dir("odd"), "trip_records")
    per_reason = {r["reason"]: r["n"] for r in
                  rejections_by_file(raw).groupBy("reason").agg(F.sum("rejected_rows").alias("n")).collect()}
    rejected = {r["reason"]: r["count"] for r in rejected_trips(raw).groupBy("reason").count().collect()}
    assert per_reason == rejected
    files = rejections_by_file(raw).select("source_file", "file_rows").distinct()
    raw_files = {r["source_file"]: r["count"] for r in raw.groupBy("source_file").count().collect()}
    assert all(raw_files[r["source_file"]] == r["file_rows"] for r in files.collect())
    assert sum(rejected.values()) + enrich_trips(clean_trips(raw)).count() == raw.count()


def test_rejections_by_file_on_empty_input(spark):
    assert rejections_by_file(raw_frame(spark, [])).count() == 0


def test_rejected_job_writes_quarantine_table(spark):
    df = R.rejected(spark, data_dir("sf0.001"))
    files = df.inputFiles()
    assert files and all("/reason=" in f for f in files)
    assert df.count() == rejected_trips(read_table(spark, data_dir("sf0.001"), "trip_records")).count()
    assert df.columns[-1] == "reason" and len(df.columns) == 20


@contextmanager
def _static_plans(spark):
    """Plan without adaptive execution, so reused exchanges show in the plan."""
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


@pytest.mark.parametrize("build", [rejected_trips, rejections_by_file])
def test_raw_rows_are_read_once(spark, build):
    raw = read_table(spark, data_dir("sf0.001"), "trip_records")
    with _static_plans(spark):
        plan = build(raw)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def _landings(spark, rows):
    return spark.createDataFrame(rows, "landing_id bigint, file_name string, landed_at timestamp_ntz")


def test_landing_lag(spark):
    landings = _landings(spark, [
        (1, "cab_trips_2024-01_a.parquet", D(2024, 2, 3)),
        (2, "cab_trips_2024-01_a.parquet", D(2024, 2, 20)),  # landed again
        (3, "cab_trips_2024-02_b.parquet", D(2024, 3, 10, 12)),
        (4, "cab_trips_export_1.parquet", D(2024, 4, 9)),
        (5, "cab_trips_2024-13_c.parquet", D(2024, 4, 9)),  # no such month
    ])
    raw = raw_frame(spark, [
        raw_row(source_file="cab_trips_2024-01_a.parquet", tpep_pickup_datetime=D(2024, 1, 31, 23)),
        raw_row(source_file="cab_trips_2024-01_a.parquet", tpep_pickup_datetime=D(2023, 12, 20)),
        raw_row(source_file="cab_trips_export_1.parquet", tpep_pickup_datetime=None),
    ])
    got = {r["file_name"]: r for r in L.landing_lag(landings, raw).collect()}
    a, b, e, c = (got[n] for n in ("cab_trips_2024-01_a.parquet", "cab_trips_2024-02_b.parquet",
                                   "cab_trips_export_1.parquet", "cab_trips_2024-13_c.parquet"))
    assert a["covered_month"] == dt.date(2024, 1, 1) and a["landings"] == 2
    assert (a["first_lag_days"], a["last_lag_days"], a["late"]) == (2.0, 19.0, False)
    assert a["records"] == 2 and a["last_pickup"] == D(2024, 1, 31, 23)
    assert a["pickup_to_landing_days"] == pytest.approx(2 + 1 / 24)
    assert (b["first_lag_days"], b["late"], b["records"], b["last_pickup"]) == (9.5, True, 0, None)
    assert (e["covered_month"], e["first_lag_days"], e["late"], e["records"]) == (None, None, None, 1)
    assert e["pickup_to_landing_days"] is None
    assert (c["covered_month"], c["late"]) == (None, None)


def test_landing_lag_before_month_end_is_negative(spark):
    landings = _landings(spark, [(1, "cab_trips_2024-01_a.parquet", D(2024, 1, 31, 12))])
    (row,) = L.landing_lag(landings, raw_frame(spark, [])).collect()
    assert row["first_lag_days"] == -0.5 and row["late"] is False and row["records"] == 0
