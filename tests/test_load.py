"""The incremental load: repeatable, order-insensitive, and serving kept in line."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from datasets import data_dir
from fixtures import D, raw_frame, raw_row
from tripflow.config import ServingConfig
from tripflow.operators.cleaning import clean_trips
from tripflow.operators.enrich import enrich_trips
from tripflow.operators.summaries import zone_hour_summary
from tripflow.plans.checked_load import load_and_check
from tripflow.plans.load import LakeLayout, load_batch, read_trips
from tripflow.quality.rules import ValidationError
from tripflow.schema import ZONE_HOUR_COLUMNS
from tripflow.sources.raw import read_table

STABLE = [c for c in ZONE_HOUR_COLUMNS if c != "report_date"]


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect()),
                  key=repr)


@pytest.fixture(scope="module")
def raw(spark):
    return read_table(spark, data_dir("sf0.001"), "trip_records")


def test_overlapping_batches_equal_one_load(spark, scratch, raw):
    day = F.dayofmonth("tpep_pickup_datetime")
    a, b = raw.where(day <= 20), raw.where(day >= 15)
    load_batch(spark, a, f"{scratch}/two", "2024-04-10")
    load_batch(spark, b, f"{scratch}/two", "2024-04-11")
    load_batch(spark, raw, f"{scratch}/one", "2024-04-10")
    two, one = LakeLayout(f"{scratch}/two"), LakeLayout(f"{scratch}/one")
    assert _rows(read_trips(spark, two)) == _rows(read_trips(spark, one))
    assert _rows(spark.read.parquet(two.zone_hour), STABLE) == _rows(spark.read.parquet(one.zone_hour), STABLE)
    expected = zone_hour_summary(enrich_trips(clean_trips(raw)), "2024-04-10")
    assert _rows(spark.read.parquet(one.zone_hour), STABLE) == _rows(expected, STABLE)


def test_late_trip_recomputes_its_day(spark, scratch):
    base = [raw_row(), raw_row(tpep_pickup_datetime=D(2024, 1, 16, 10), tpep_dropoff_datetime=D(2024, 1, 16, 11))]
    load_batch(spark, raw_frame(spark, base), scratch, "2024-04-10")
    late = [raw_row(fare_amount=80.0, total_amount=90.0)]
    result = load_batch(spark, raw_frame(spark, late), scratch, "2024-04-20")
    assert result.touched_dates == [dt.date(2024, 1, 15)] and result.counts["new_trip_rows"] == 1
    zh = {r["pickup_date"]: r for r in spark.read.parquet(LakeLayout(scratch).zone_hour).collect()}
    assert zh[dt.date(2024, 1, 15)]["trip_count"] == 2 and zh[dt.date(2024, 1, 15)]["avg_fare"] == 70.0
    assert zh[dt.date(2024, 1, 15)]["report_date"] == dt.date(2024, 4, 20)
    assert zh[dt.date(2024, 1, 16)]["report_date"] == dt.date(2024, 4, 10)


def test_no_serving_url_skips(spark, scratch):
    result = load_batch(spark, raw_frame(spark, [raw_row()]), scratch, "2024-04-10", ServingConfig())
    assert result.served is False and result.counts["new_trip_rows"] == 1


def test_run_counts_are_stored(spark, scratch):
    for _ in range(2):
        load_batch(spark, raw_frame(spark, [raw_row(), raw_row(), raw_row(fare_amount=-1.0)]), scratch, "2024-04-10")
    (run,) = spark.read.parquet(LakeLayout(scratch).runs).collect()
    assert run.asDict() == {"run_date": dt.date(2024, 4, 10), "raw_rows": 3, "cleaned_rows": 1, "fact_rows": 1,
                            "zone_hour_rows": 1, "daily_rows": 1}


def test_a_failed_gate_is_signalled(spark, scratch):
    raw = read_table(spark, data_dir("odd"), "trip_records")
    with pytest.raises(ValidationError):
        load_and_check(spark, raw, scratch, "2024-04-10", raise_on_fail=True)
    assert load_and_check(spark, raw.limit(0), f"{scratch}/empty", "2024-04-10").count() == 0
