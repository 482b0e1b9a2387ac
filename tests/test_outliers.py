"""Fare fences against a brute-force computation."""

import math

from datasets import data_dir
from tripflow.operators.outliers import fare_outlier_fences_approx, flag_outliers
from tripflow.sources.raw import read_table


def _brute(values, p):
    v = sorted(values)
    pos = p * (len(v) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return v[lo] + (v[hi] - v[lo]) * (pos - lo)


def test_exact_fences_match_brute_force(spark):
    df = spark.createDataFrame([(1, float(x)) for x in [1, 2, 3, 4, 100]] + [(2, 5.0), (2, None), (None, 3.0)],
                               "pu_location_id int, fare_amount double")
    got = {r["pu_location_id"]: r for r in flag_outliers(df).collect()}
    assert set(got) == {1, 2}
    assert got[1]["q1"] == _brute([1, 2, 3, 4, 100], 0.25) and got[1]["q3"] == _brute([1, 2, 3, 4, 100], 0.75)
    assert got[1]["outliers"] == 1 and got[2]["outliers"] == 0


def test_approximate_fences_rank_bound(spark):
    trips = read_table(spark, data_dir("sf0.01"), "served_trips")
    fares = {}
    for zone, fare in trips.select("pu_location_id", "fare_amount").dropna().collect():
        fares.setdefault(zone, []).append(fare)
    for r in fare_outlier_fences_approx(trips).collect():
        v = sorted(fares[r["pu_location_id"]])
        n = len(v)
        tol = max(1, n // 10000)
        for q, p in ((r["q1"], 0.25), (r["q3"], 0.75)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == q]
            assert ranks and min(abs(k - target) for k in ranks) <= tol
        lo, hi = r["lower_fence"], r["upper_fence"]
        assert r["outliers"] == sum(1 for x in v if x < lo or x > hi)
