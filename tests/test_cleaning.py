"""Cleaning and enrichment on small tables: golden values and boundaries."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fixtures import D, raw_frame, raw_row, thursday_trips
from datasets import data_dir

from tripflow.operators.cleaning import cast_columns, clean_trips, normalize_columns
from tripflow.operators.enrich import add_metrics, enrich_trips
from tripflow.operators.rejects import rejected_trips
from tripflow.operators.summaries import daily_summary, zone_hour_summary


def test_metrics_of_known_trips(spark):
    rows = {r["pickup_hour"]: r for r in add_metrics(clean_trips(raw_frame(spark, thursday_trips()))).collect()}
    got = {hour: [r[c] for c in ("trip_duration_minutes", "speed_mph", "fare_per_mile", "fare_per_minute", "tip_pct")]
           for hour, r in rows.items()}
    assert got == {
        8: pytest.approx([24.0, 19.0, 3.684211, 1.166667, 25.0], abs=1e-6),
        17: pytest.approx([36.0, 7.5, 8.0, 1.0, 0.0]),
        21: pytest.approx([12.0, 15.0, 5.0, 1.25, 10.0]),
    }
    assert {hour for hour, r in rows.items() if r["is_airport_trip"]} == {17}
    assert {r["pickup_date"] for r in rows.values()} == {dt.date(2024, 3, 7)}


def test_summaries_of_known_trips(spark):
    fact = enrich_trips(clean_trips(raw_frame(spark, thursday_trips())))
    (day,) = daily_summary(fact, "2024-04-10").collect()
    assert (day["total_trips"], day["total_passengers"], day["airport_trips"], day["active_pickup_zones"]) == (3, 7, 1, 2)
    means = [day[c] for c in ("avg_distance_miles", "avg_duration_minutes", "avg_fare", "avg_tip_pct", "avg_speed_mph")]
    assert means == pytest.approx([5.033333, 24.0, 26.333333, 11.666667, 13.833333], abs=1e-6)
    assert day["total_revenue"] == pytest.approx(101.0)
    assert day["metric_date"] == dt.date(2024, 4, 10)
    assert [r["trip_count"] for r in zone_hour_summary(fact, "2024-04-10").collect()] == [1, 1, 1]


def test_only_valid_rows_stay(spark):
    defects = [raw_row(**change) for change in DROPPED]
    assert clean_trips(raw_frame(spark, thursday_trips() + defects)).count() == 3


def test_normalize_ignores_case_and_missing(spark):
    df = spark.createDataFrame([(1, 2)], "vendorid int, Extra_Column int")
    assert normalize_columns(df).columns == ["vendor_id", "Extra_Column"]


def test_cast_truncates_and_nulls(spark):
    df = spark.createDataFrame([(6.9,), (0.9,), (-0.5,), (float("nan"),), (float("inf"),), (3e10,), (None,)],
                               "passenger_count double")
    got = [r[0] for r in cast_columns(df).collect()]
    assert got == [6, 0, 0, None, None, None, None]


KEPT = [
    dict(trip_distance=0.0), dict(trip_distance=500.0, tpep_dropoff_datetime=D(2024, 1, 15, 13, 0)),
    dict(fare_amount=0.0), dict(fare_amount=1000.0), dict(total_amount=0.0), dict(total_amount=float("nan")),
    dict(passenger_count=1.0), dict(passenger_count=6.0), dict(passenger_count=6.9),
    dict(tpep_dropoff_datetime=D(2024, 1, 15, 10, 0, 0, 1)),
    dict(PULocationID=0), dict(DOLocationID=266), dict(tip_amount=None), dict(tip_amount=-1.0),
]
DROPPED = [
    dict(trip_distance=-0.01), dict(trip_distance=500.01), dict(trip_distance=None), dict(trip_distance=float("nan")),
    dict(fare_amount=-0.01), dict(fare_amount=1000.01), dict(fare_amount=None), dict(fare_amount=float("nan")),
    dict(total_amount=-0.01), dict(total_amount=None),
    dict(passenger_count=0.0), dict(passenger_count=0.9), dict(passenger_count=7.0), dict(passenger_count=None),
    dict(passenger_count=float("nan")),
    dict(tpep_dropoff_datetime=D(2024, 1, 15, 10, 0)), dict(tpep_dropoff_datetime=None),
    dict(tpep_pickup_datetime=None), dict(PULocationID=None), dict(DOLocationID=None),
]


@pytest.mark.parametrize("change", KEPT, ids=[str(c) for c in KEPT])
def test_boundary_kept(spark, change):
    assert clean_trips(raw_frame(spark, [raw_row(**change)])).count() == 1


@pytest.mark.parametrize("change", DROPPED, ids=[str(c) for c in DROPPED])
def test_boundary_dropped(spark, change):
    assert clean_trips(raw_frame(spark, [raw_row(**change)])).count() == 0


def test_duplicates_and_near_duplicates(spark):
    rows = [raw_row(), raw_row(source_file="other.parquet"), raw_row(tip_amount=None), raw_row(tip_amount=None),
            raw_row(tip_amount=6.0)]
    assert clean_trips(raw_frame(spark, rows)).count() == 3


def test_one_second_and_microsecond_trips(spark):
    rows = [raw_row(tpep_dropoff_datetime=D(2024, 1, 15, 10, 0, 0, 1)),
            raw_row(tpep_pickup_datetime=D(2024, 1, 15, 10, 0, 0, 900000),
                    tpep_dropoff_datetime=D(2024, 1, 15, 10, 0, 1, 100000), trip_distance=0.01)]
    got = sorted((r["trip_duration_minutes"], r["speed_mph"]) for r in enrich_trips(clean_trips(raw_frame(spark, rows))).collect())
    assert got[0] == (0.0, None)
    assert got[1][0] == pytest.approx(1 / 60) and got[1][1] == pytest.approx(36.0)


def test_speed_rule_and_midnight(spark):
    rows = [raw_row(trip_distance=500.0, tpep_dropoff_datetime=D(2024, 1, 15, 12, 30)),  # 200 mph exactly
            raw_row(trip_distance=500.0, tpep_dropoff_datetime=D(2024, 1, 15, 12, 29)),  # faster
            raw_row(tpep_pickup_datetime=D(2024, 1, 15, 23, 50), tpep_dropoff_datetime=D(2024, 1, 16, 0, 20))]
    out = enrich_trips(clean_trips(raw_frame(spark, rows))).collect()
    assert len(out) == 2
    late = [r for r in out if r["pickup_hour"] == 23][0]
    assert late["pickup_date"] == dt.date(2024, 1, 15) and late["trip_duration_minutes"] == 30.0


def test_tip_pct_zero_fare_and_null_tip(spark):
    rows = [raw_row(fare_amount=0.0, tip_amount=None), raw_row(tip_amount=None), raw_row(tip_amount=-6.0)]
    got = sorted((r["fare_amount"], r["tip_pct"] if r["tip_pct"] is not None else math.inf)
                 for r in enrich_trips(clean_trips(raw_frame(spark, rows))).collect())
    assert got == [(0.0, 0.0), (60.0, -10.0), (60.0, math.inf)]


def test_airport_zones(spark):
    rows = [raw_row(PULocationID=1), raw_row(PULocationID=138), raw_row(DOLocationID=132), raw_row(PULocationID=2)]
    flags = sorted(r["is_airport_trip"] for r in enrich_trips(clean_trips(raw_frame(spark, rows))).collect())
    assert flags == [False, True, True, True]


def test_empty_input(spark):
    empty = raw_frame(spark, [])
    fact = enrich_trips(clean_trips(empty))
    assert fact.count() == 0 and zone_hour_summary(fact, "2024-04-10").count() == 0


def test_rejections_account_for_every_row(spark):
    rows = [raw_row(), raw_row(), raw_row(), raw_row(fare_amount=-1.0), raw_row(PULocationID=None, fare_amount=-1.0),
            raw_row(trip_distance=499.0, tpep_dropoff_datetime=D(2024, 1, 15, 11, 0))]
    raw = raw_frame(spark, rows)
    reasons = sorted(r["reason"] for r in rejected_trips(raw).collect())
    assert reasons == ["amounts", "duplicate", "duplicate", "required", "speed"]
    assert len(reasons) + enrich_trips(clean_trips(raw)).count() == len(rows)


def test_rejected_many_copies_split(spark):
    from tripflow.operators.merge import replicate_rows

    df = spark.createDataFrame([("a", 250), ("b", 3), ("c", 0)], "k string, n long")
    out = replicate_rows(df, "n", chunk=100)
    counts = {r["k"]: r["count"] for r in out.groupBy("k").count().collect()}
    assert counts == {"a": 250, "b": 3}


def test_cleaning_is_idempotent(spark):
    raw = spark.read.parquet(data_dir("odd") + "/trip_records.parquet")
    once = clean_trips(raw)
    twice = clean_trips(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_results_ignore_partitioning(spark):
    raw = spark.read.parquet(data_dir("odd") + "/trip_records.parquet")
    a = zone_hour_summary(enrich_trips(clean_trips(raw)), "2024-04-10").select("pickup_date", "pu_location_id", "pickup_hour", "trip_count", "unique_destinations")
    b = zone_hour_summary(enrich_trips(clean_trips(raw.repartition(7).orderBy(F.rand(1)))), "2024-04-10").select(*a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stamps(spark):
    from tripflow.operators.enrich import stamp_processing, stamp_run_date

    daily = spark.createDataFrame([(dt.date(2024, 1, 1), "2024-01-02")], "pickup_date date, metric_date string")
    assert stamp_run_date(daily, "2024-04-10").first()["metric_date"] == dt.date(2024, 4, 10)
    assert stamp_run_date(daily).first()["metric_date"] == dt.datetime.now(dt.timezone.utc).date()
    with pytest.raises(ValueError):
        stamp_run_date(daily, "2024-02-30")
    row = stamp_processing(daily, "2024-04-10", "2024-04-10 06:00:00").first()
    assert row["processing_date"] == dt.date(2024, 4, 10) and row["processed_at"] == dt.datetime(2024, 4, 10, 6)
