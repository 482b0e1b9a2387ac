"""A stored copy of the trips is compared by content and repaired on the dates that differ."""

import datetime as dt
import os
from collections import Counter
from tripflow.plans.sync import date_checksums, sync_lake_table
from tripflow.sources.lake import write_partitioned

COLUMNS = "pickup_hour int, tip double, total double, pickup_date date"
MONDAY, TUESDAY, WEDNESDAY, THURSDAY = (dt.date(2024, 1, day) for day in range(1, 5))
SOURCE = [(1, None, 5.0, MONDAY), (1, None, 5.0, MONDAY), (2, 0.0, float("nan"), TUESDAY), (3, 1.0, 2.0, WEDNESDAY)]


def _files(path):
    return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def _report(rows):
    return {row[0]: tuple(row)[1:] for row in rows.collect()}


def test_only_dates_that_differ_are_written(spark, scratch):
    source = spark.createDataFrame(SOURCE, COLUMNS)
    # A value in the wrong column, an equal row written differently, a lost date, and two dates the source lacks.
    stored = [(1, 5.0, None, MONDAY), (1, None, 5.0, MONDAY), (2, -0.0, float("nan"), TUESDAY), (4, 1.0, 1.0, THURSDAY), (5, 1.0, 1.0, None)]
    path = f"{scratch}/served"
    write_partitioned(spark.createDataFrame(stored, COLUMNS), path, ["pickup_date"])
    before = {name: time for name, time in _files(path).items() if "2024-01-02" in name}

    assert _report(sync_lake_table(spark, source, path)) == {
        MONDAY: (2, 2, 1, 1, "REPAIRED"), TUESDAY: (1, 1, 0, 0, "PASS"), WEDNESDAY: (1, 0, 1, 0, "REPAIRED"),
        THURSDAY: (0, 1, 0, 1, "REPAIRED"), None: (0, 1, 0, 1, "REPAIRED")}
    assert before and before.items() <= _files(path).items()
    repaired = spark.read.schema(source.schema).parquet(path)
    assert Counter(map(str, repaired.collect())) == Counter(map(str, source.replace(0.0, -0.0, "tip").collect()))
    assert {row[-1] for row in _report(sync_lake_table(spark, source, path)).values()} == {"PASS"}


def test_empty_tables_agree(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert date_checksums(empty, empty).collect() == []
