"""Running summaries against a full recount, and fences from sketches against all values."""

import datetime as dt
import math

import pytest

from fixtures import raw_frame, raw_row, thursday_trips
from oracle import normalize_rows
from tripflow.operators.cleaning import clean_trips
from tripflow.operators.enrich import enrich_trips
from tripflow.operators.outliers import fences_from_sketches, value_sketches
from tripflow.operators.states import daily_from_states, zone_hour_from_states
from tripflow.operators.summaries import daily_summary, zone_hour_summary
from tripflow.plans import running_summaries
from tripflow.plans.running_summaries import RunningSummaries, add_trips


def _trips(spark, rows):
    return enrich_trips(clean_trips(raw_frame(spark, rows)))


def _same(summary, recount):
    return normalize_rows(summary.collect()) == normalize_rows(recount.select(*summary.columns).collect())


def test_late_trips_update_their_groups(spark, scratch):
    # Made-up late trips: one joins a stored group with the same destination, one has no tip or passengers.
    morning = {"tpep_pickup_datetime": dt.datetime(2024, 3, 7, 8, 50), "tpep_dropoff_datetime": dt.datetime(2024, 3, 7, 9, 20)}
    late = [raw_row(PULocationID=75, DOLocationID=236, trip_distance=5.0, **morning),
            raw_row(PULocationID=75, DOLocationID=1, trip_distance=0.0, **morning), raw_row()]
    store = RunningSummaries(scratch)
    assert store.read(spark, "states") is None
    assert add_trips(_trips(spark, []), scratch, "empty") and store.read(spark, "states") is None
    assert add_trips(_trips(spark, thursday_trips()), scratch, "first")
    assert add_trips(_trips(spark, late), scratch, "late")
    assert not add_trips(_trips(spark, late), scratch, "late")

    states, everything = store.read(spark, "states"), _trips(spark, thursday_trips() + late)
    assert _same(zone_hour_from_states(states, "2024-04-10"), zone_hour_summary(everything, "2024-04-10"))
    assert _same(daily_from_states(states, "2024-04-10"), daily_summary(everything, "2024-04-10", exact_zones=True))


def test_a_batch_that_fails_leaves_no_trace(spark, scratch, monkeypatch):
    first = _trips(spark, thursday_trips())
    with monkeypatch.context() as broken:
        broken.setattr(running_summaries, "value_sketches", lambda rows, keys: rows.select("missing"))
        with pytest.raises(Exception, match="missing"):
            add_trips(first, scratch, "first")
    assert add_trips(first, scratch, "first")
    states = RunningSummaries(scratch).read(spark, "states")
    assert _same(zone_hour_from_states(states, "2024-04-10"), zone_hour_summary(first, "2024-04-10"))


def test_fences_from_parts_keep_the_rank_bound(spark):
    values = [float((i * 7919) % 100_003) for i in range(90_000)]
    rows = spark.createDataFrame([(i % 5, i % 2, v) for i, v in enumerate(values)] + [(0, 2, None), (0, None, 3.0)], "day int, zone int, fare double")
    found = {r.zone: r for r in fences_from_sketches(value_sketches(rows, ["day", "zone"], "fare"), ["zone"]).collect()}
    assert set(found) == {0, 1, None} and found[None].q1 == found[None].upper_fence == 3.0
    for zone in (0, 1):
        ranked, row = sorted(values[zone::2]), found[zone]
        assert row.n == len(ranked)
        for quartile, p in ((row.q1, 0.25), (row.q3, 0.75)):
            assert abs(ranked.index(quartile) + 1 - math.ceil(p * row.n)) <= row.n / 10_000
        assert row.upper_fence == row.q3 + 1.5 * (row.q3 - row.q1)
