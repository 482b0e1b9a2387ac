"""Property tests: cleaning and enrichment against a plain-Python statement of the rules."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fixtures import RAW_COLUMNS, raw_frame, raw_row
from tripflow.operators.cleaning import clean_trips
from tripflow.operators.enrich import enrich_trips

T0 = dt.datetime(2024, 1, 15, 10, 0)
NAN = float("nan")

distances = st.sampled_from([0.0, 0.5, 30.0, 500.0, 500.01, -0.01, None, NAN])
fares = st.sampled_from([0.0, 12.5, 1000.0, 1000.01, -0.01, None, NAN])
totals = st.sampled_from([0.0, 20.0, -0.01, None, NAN])
passengers = st.sampled_from([0.9, 1.0, 6.0, 6.9, 7.0, None, NAN])
offsets = st.sampled_from([None, 0, 1, 900_000, 1_000_000, 600_000_000, 10_800_000_000])  # microseconds
zones = st.sampled_from([1, 132, 161, 0, 266, None])
tips = st.sampled_from([0.0, 2.0, -1.0, None])

raw_rows = st.lists(
    st.builds(
        lambda d, f, t, p, o, pu, do, tip: raw_row(
            trip_distance=d, fare_amount=f, total_amount=t, passenger_count=p,
            tpep_dropoff_datetime=None if o is None else T0 + dt.timedelta(microseconds=o),
            PULocationID=pu, DOLocationID=do, tip_amount=tip),
        distances, fares, totals, passengers, offsets, zones, zones, tips),
    min_size=0, max_size=12,
)


def _truncate(x):
    if x is None or math.isnan(x) or math.isinf(x):
        return None
    return int(x)


def _ge(a, b):  # Spark orders NaN above every number
    return a is not None and (math.isnan(a) or a >= b)


def _le(a, b):
    return a is not None and not math.isnan(a) and a <= b


def _whole_seconds(t):
    return (t - dt.datetime(1970, 1, 1)) // dt.timedelta(seconds=1)


def _expected_fact(rows):
    kept = set()
    for r in rows:
        d = dict(zip(RAW_COLUMNS, r))
        pc = _truncate(d["passenger_count"])
        if d["tpep_pickup_datetime"] is None or d["tpep_dropoff_datetime"] is None:
            continue
        if d["PULocationID"] is None or d["DOLocationID"] is None:
            continue
        if not d["tpep_dropoff_datetime"] > d["tpep_pickup_datetime"]:
            continue
        if not (_ge(d["trip_distance"], 0) and _le(d["trip_distance"], 500)):
            continue
        if not (_ge(d["fare_amount"], 0) and _le(d["fare_amount"], 1000) and _ge(d["total_amount"], 0)):
            continue
        if pc is None or not 1 <= pc <= 6:
            continue
        secs = _whole_seconds(d["tpep_dropoff_datetime"]) - _whole_seconds(d["tpep_pickup_datetime"])
        minutes = secs / 60.0
        speed = d["trip_distance"] / (minutes / 60.0) if minutes > 0 else None
        if speed is not None and not speed <= 200:
            continue
        key = tuple("NaN" if isinstance(v, float) and math.isnan(v) else v
                    for v in (d["tpep_dropoff_datetime"], pc, d["trip_distance"], d["fare_amount"], d["total_amount"],
                              d["PULocationID"], d["DOLocationID"], d["tip_amount"]))
        kept.add((key, minutes, speed))
    return kept


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=raw_rows)
def test_clean_and_enrich_match_plain_rules(spark, rows):
    fact = enrich_trips(clean_trips(raw_frame(spark, rows))).collect()
    got = set()
    for r in fact:
        key = tuple("NaN" if isinstance(v, float) and math.isnan(v) else v
                    for v in (r["dropoff_datetime"], r["passenger_count"], r["trip_distance"], r["fare_amount"],
                              r["total_amount"], r["pu_location_id"], r["do_location_id"], r["tip_amount"]))
        got.add((key, r["trip_duration_minutes"], r["speed_mph"]))
    assert len(fact) == len(got)
    assert got == _expected_fact(rows)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=raw_rows)
def test_cleaning_twice_changes_nothing(spark, rows):
    once = clean_trips(raw_frame(spark, rows))
    twice = clean_trips(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
