"""Keyed upsert, multiset difference and the create-or-merge lake write."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripflow.operators.merge import DuplicateKeyError, multiset_difference, upsert
from tripflow.sources.lake import write_or_merge

SCHEMA = "pickup_date date, pu_location_id int, pickup_hour int, trip_count bigint"
D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def test_upsert_semantics(spark):
    target = spark.createDataFrame([(D1, 1, 0, 1), (D1, 1, 0, 1), (D1, 2, 0, 5), (D1, None, 3, 7)], SCHEMA)
    source = spark.createDataFrame([(D1, 1, 0, 10), (D2, 9, 9, 99), (D1, None, 3, 70)], SCHEMA)
    got = sorted((tuple(r) for r in upsert(target, source, ["pickup_date", "pu_location_id", "pickup_hour"]).collect()), key=repr)
    assert got == sorted([(D1, 1, 0, 10), (D1, 1, 0, 10), (D1, 2, 0, 5), (D1, None, 3, 70), (D2, 9, 9, 99)], key=repr)


def test_upsert_rejects_repeated_source_keys(spark):
    target = spark.createDataFrame([(D1, 1, 0, 1)], SCHEMA)
    source = spark.createDataFrame([(D1, 1, 0, 2), (D1, 1, 0, 3)], SCHEMA)
    with pytest.raises(DuplicateKeyError):
        upsert(target, source, ["pickup_date", "pu_location_id", "pickup_hour"])


def test_multiset_difference(spark):
    left = spark.createDataFrame([("a",)] * 5 + [("b",)] + [(None,)] * 2, "k string")
    right = spark.createDataFrame([("a",)] * 2 + [("b",)] * 3 + [(None,)], "k string")
    got = sorted((r["k"] or "") for r in multiset_difference(left, right).collect())
    assert got == ["", "a", "a", "a"]


def test_write_or_merge_create_then_upsert(spark, scratch):
    path = f"{scratch}/zh"
    keys, parts = ["pickup_date", "pu_location_id", "pickup_hour"], ["pickup_date"]
    first = spark.createDataFrame([(D1, 1, 0, 1), (D2, 1, 0, 2)], SCHEMA)
    assert write_or_merge(spark, first, path, keys, parts) == "created"
    second = spark.createDataFrame([(D2, 1, 0, 20), (D2, 2, 0, 30)], SCHEMA)
    assert write_or_merge(spark, second, path, keys, parts) == "merged"
    got = sorted(tuple(r) for r in spark.read.parquet(path).select(*first.columns).collect())
    assert got == [(D1, 1, 0, 1), (D2, 1, 0, 20), (D2, 2, 0, 30)]
    bad = spark.createDataFrame([(D1, 1, 0, 5), (D1, 1, 0, 6)], SCHEMA)
    with pytest.raises(DuplicateKeyError):
        write_or_merge(spark, bad, path, keys, parts)
    again = sorted(tuple(r) for r in spark.read.parquet(path).select(*first.columns).collect())
    assert again == got


def test_write_partitioned_replaces(spark, scratch):
    from tripflow.sources.lake import write_partitioned

    path = f"{scratch}/t"
    df = spark.createDataFrame([(D1, 1, 0, 1), (None, 2, 0, 1)], SCHEMA)
    write_partitioned(df, path, ["pickup_date"])
    write_partitioned(df, path, ["pickup_date"])
    back = spark.read.parquet(path)
    assert back.count() == 2 and back.where(F.col("pickup_date").isNull()).count() == 1


def test_rows_not_in_is_null_safe_and_float_aware(spark):
    from tripflow.operators.merge import rows_not_in

    schema = "a double, b string"
    left = spark.createDataFrame([(0.0, None), (float("nan"), "x"), (1.0, "y"), (2.0, "z")], schema)
    right = spark.createDataFrame([(-0.0, None), (float("nan"), "x"), (1.0, "Y")], schema)
    got = sorted((r["a"], r["b"]) for r in rows_not_in(left, right, ["a", "b"]).collect())
    assert got == [(1.0, "y"), (2.0, "z")]
