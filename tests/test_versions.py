"""Corrected copies of trips, the history of daily figures, and trips under way."""

import pytest

from fixtures import D, raw_frame, raw_row
from tripflow.operators.occupancy import trips_under_way
from tripflow.plans.corrections import settle_trips
from tripflow.plans.history import FiguresHistory, record_landings
from tripflow.schema import CANONICAL_COLUMNS, FACT_COLUMNS


def _landings(spark, *rows):
    return spark.createDataFrame([(number, name, D(2024, 4, day)) for number, name, day in rows], "landing_id long, file_name string, landed_at timestamp_ntz")


def test_last_landed_version_is_current(spark, scratch):
    # One trip in four versions and one that never changed.
    raw = raw_frame(spark, [
        raw_row(source_file="late", total_amount=70.0, tip_amount=5.0), raw_row(source_file="late", total_amount=70.0, tip_amount=None),
        raw_row(source_file="early", total_amount=99.0), raw_row(source_file="early", total_amount=99.0), raw_row(source_file="never", total_amount=500.0),
        raw_row(source_file="early", fare_amount=10.0)])
    landings = _landings(spark, (1, "late", 1), (2, "early", 2), (3, "late", 3))
    current = settle_trips(spark, raw, landings, scratch, "2024-04-10")
    assert sorted((r["fare_amount"], r["total_amount"], r["tip_amount"], r["versions"]) for r in current.collect()) == [(10.0, 70.0, 5.0, 1), (60.0, 70.0, 5.0, 4)]
    replaced = spark.read.parquet(f"{scratch}/replaced").collect()
    assert sorted((r["total_amount"], r["tip_amount"] or 0) for r in replaced) == [(70.0, 0), (99.0, 5.0), (500.0, 5.0)]
    assert spark.read.parquet(f"{scratch}/daily").first()["total_revenue"] == 140.0
    assert spark.read.parquet(f"{scratch}/zone_hour").first()["trip_count"] == 2


def test_later_landings_add_versions(spark, scratch):
    history = FiguresHistory(scratch)

    def versions():
        rows = history.read(spark, "versions").orderBy("pickup_date", "version").collect()
        return [(r["pickup_date"].day, r["version"], r["landing_id"], r["new_trips"], r["total_trips"], r["total_revenue"], r["avg_fare"], r["active_pickup_zones"]) for r in rows]

    def trip(name, fare, zone, day=15):
        return raw_row(source_file=name, fare_amount=fare, total_amount=fare, PULocationID=zone, tpep_pickup_datetime=D(2024, 1, day, 10), tpep_dropoff_datetime=D(2024, 1, day, 13))

    raw = raw_frame(spark, [trip("a", 10.0, 7), trip("a", 10.0, 7), trip("a", 20.0, 8, 16), trip("b", 10.0, 7), trip("b", 40.0, 7), trip("b", 70.0, 9), trip("empty", -1.0, 7)])
    first, second = (1, "a", 1), (2, "b", 2)
    assert record_landings(spark, _landings(spark, (0, "empty", 1)), raw, scratch)
    assert history.read(spark, "versions") is None
    assert record_landings(spark, _landings(spark, first), raw, scratch)
    expected = [(15, 1, 1, 1, 1, 10.0, 10.0, 1), (16, 1, 1, 1, 1, 20.0, 20.0, 1)]
    assert versions() == expected

    assert record_landings(spark, _landings(spark, first, second, (3, "a", 3)), raw, scratch)
    expected.insert(1, (15, 2, 2, 2, 3, 120.0, 40.0, 2))
    assert versions() == expected
    assert not record_landings(spark, _landings(spark, first, second), raw, scratch)
    with pytest.raises(ValueError, match="precedes"):
        record_landings(spark, _landings(spark, (9, "b", 2)), raw, scratch)
    assert versions() == expected


def test_trips_in_each_hour(spark):
    times = [
        (D(2024, 1, 1, 22, 30), D(2024, 1, 2, 0, 0)),  # ends as the hour does
        (D(2024, 1, 1, 23, 0), D(2024, 1, 1, 23, 10)),
        (D(2024, 1, 1, 23, 10), D(2024, 1, 1, 23, 10, 0, 500_000)),  # begins as the one before ends
        (D(1969, 12, 31, 23, 59, 59), D(1970, 1, 1, 0, 0, 0, 1)),
    ]
    trips = spark.createDataFrame(times, "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    rows = [(r[0], r[1], r[2], round(r[3] * 60_000_000)) for r in trips_under_way(trips).orderBy("hour_start").collect()]
    assert rows == [(D(1969, 12, 31, 23), 1, 1, 1_000_000), (D(1970, 1, 1), 1, 1, 1), (D(2024, 1, 1, 22), 1, 1, 1_800_000_000), (D(2024, 1, 1, 23), 3, 2, 4_200_500_000)]
    assert trips_under_way(trips.limit(0)).collect() == []


def test_versions_are_stored_without_derived_columns(spark, scratch):
    current = settle_trips(spark, raw_frame(spark, [raw_row(source_file="a")]), _landings(spark, (1, "a", 1)), scratch, "2024-04-10")
    assert set(spark.read.parquet(f"{scratch}/versions").columns) == {*CANONICAL_COLUMNS, "pickup_date", "landed_at"}
    assert set(current.columns) == {*FACT_COLUMNS, "versions"}
