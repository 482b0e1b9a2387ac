"""Forecast demand is closer to what came than the plain average, and knows only the past."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from datasets import data_dir
from tripflow.jobs.raw_trips import enrich
from tripflow.operators.forecast import forecast_zone_demand

START = dt.date(2024, 3, 11)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_beats_the_plain_average(spark, folder):
    trips = enrich(spark, data_dir(folder)).select("pu_location_id", "pickup_date", "pickup_hour")
    rows = forecast_zone_demand(spark, trips, START).collect()
    zones = trips.where(F.col("pickup_date") < F.lit(START)).select("pu_location_id").distinct().count()
    assert len(rows) == zones * 7 * 24 == len({tuple(row)[:3] for row in rows})
    assert all(0 <= row["predicted_trips"] < float("inf") for row in rows)

    recent = trips.where(F.col("pickup_date").between(START - dt.timedelta(days=28), START - dt.timedelta(days=1)))
    plain = {(r[0], r[1]): r[2] / 28 for r in recent.groupBy("pu_location_id", "pickup_hour").count().collect()}
    errors = [((r["predicted_trips"] - r["actual_trips"]) ** 2, (plain.get((r["pu_location_id"], r["pickup_hour"]), 0) - r["actual_trips"]) ** 2) for r in rows]
    assert sum(e[0] for e in errors) < sum(e[1] for e in errors)


def test_learns_weekdays_from_the_past_only(spark):
    days = [START - dt.timedelta(days=n) for n in range(1, 29)]
    past = [(7, day, 8) for day in days for _ in range(40 if day.weekday() < 5 else 4)]
    columns = "pu_location_id int, pickup_date date, pickup_hour int"

    def predictions(rows):
        return {tuple(r)[:3]: (round(r[3], 9), r[4]) for r in forecast_zone_demand(spark, spark.createDataFrame(rows, columns), START).collect()}

    found = predictions(past)
    assert found[7, START, 8][0] == pytest.approx(40, rel=0.1) and found[7, START + dt.timedelta(days=6), 8][0] == pytest.approx(4, abs=1)
    later = predictions([*past, (7, START, 8), (9, START, 8)])
    assert {key: value[0] for key, value in later.items()} == {key: value[0] for key, value in found.items()}
    assert later[7, START, 8][1] == 1 and predictions([(9, START, 8)]) == {}
