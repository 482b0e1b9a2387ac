"""Files that are delivered again, loads that fail, and serving dates that are replaced."""

import datetime as dt

import pytest

from fixtures import D, raw_frame, raw_row
from tripflow.plans.deliveries import DeliveryStore, load_deliveries
from tripflow.schema import CANONICAL_COLUMNS


def _fares(spark, store):
    """The stored fares, and the trips that each summary counts."""
    trips, zone_hour, daily = (store.read(spark, table).collect() for table in ("trips", "zone_hour", "daily"))
    return sorted(r["fare_amount"] for r in trips), sum(r["trip_count"] for r in zone_hour), sorted((r["pickup_date"].day, r["total_trips"]) for r in daily)


def _trip(file, fare, day=15):
    return raw_row(source_file=file, fare_amount=fare, tpep_pickup_datetime=D(2024, 1, day, 10), tpep_dropoff_datetime=D(2024, 1, day, 13))


def test_a_new_version_replaces_the_old_one(spark, scratch):
    store = DeliveryStore(scratch)
    first = [_trip("a", 10.0), _trip("a", 10.0), _trip("a", 20.0), _trip("a", 30.0, 16), _trip("b", 20.0), _trip("b", 40.0)]
    load_deliveries(spark, raw_frame(spark, first), scratch, "2024-04-10")
    assert _fares(spark, store) == ([10.0, 20.0, 30.0, 40.0], 4, [(15, 3), (16, 1)])

    # 10 and 30 were only in the old version of "a"; 20 is still in "b".
    again = raw_frame(spark, [_trip("a", 11.0)])
    assert load_deliveries(spark, again, scratch, "2024-04-11") == [dt.date(2024, 1, 15), dt.date(2024, 1, 16)]
    expected = ([11.0, 20.0, 40.0], 3, [(15, 3)])
    assert _fares(spark, store) == expected

    def refuse(trips):
        assert trips.count() == 2
        raise ValueError("refused")

    with pytest.raises(ValueError, match="refused"):
        load_deliveries(spark, raw_frame(spark, [_trip("b", 50.0)]), scratch, "2024-04-12", check=refuse)
    assert _fares(spark, store) == expected

    load_deliveries(spark, raw_frame(spark, [_trip("b", -1.0)]), scratch, "2024-04-12")  # no valid trip is left in "b"
    assert _fares(spark, store) == ([11.0], 1, [(15, 1)])


def test_held_rows_have_no_derived_columns(spark, scratch):
    load_deliveries(spark, raw_frame(spark, [_trip("a", 10.0)]), scratch, "2024-04-10")
    assert set(spark.read.parquet(f"{scratch}/held").columns) == {*CANONICAL_COLUMNS, "source_file", "pickup_date", "load"}
    assert DeliveryStore(scratch).read(spark, "trips").first()["trip_duration_minutes"] == 180.0
