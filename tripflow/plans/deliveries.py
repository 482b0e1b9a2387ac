"""Trips kept by delivery: a file that is delivered again replaces what it brought before.

A load writes its rows under a name of its own and is then committed by one small file, which
says for which delivered files and which pickup dates its rows now stand. Readers follow the
commits, so they see all tables of a load or none of them, and a load that fails half way
leaves no trace. Nothing that is stored is changed or deleted.

A trip is stored once, as long as the current version of any file holds it. Only the pickup
dates of the delivered files, and of the versions they replace, are read and written again.
One load runs at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.config import CleaningRules, parse_date
from tripflow.operators.cleaning import cleaning_filter, to_canonical
from tripflow.operators.enrich import enrich_trips, with_fact_columns
from tripflow.operators.summaries import daily_summary, zone_hour_summary
from tripflow.schema import CANONICAL_COLUMNS, DAILY_COLUMNS, FACT_COLUMNS, ZONE_HOUR_COLUMNS
from tripflow.session import path_exists
from tripflow.sources.lake import append_partitioned

_BY_LOAD = ["pickup_date", "load"]
_COLUMNS = {"trips": FACT_COLUMNS, "zone_hour": ZONE_HOUR_COLUMNS, "daily": DAILY_COLUMNS}


@dataclass(frozen=True)
class DeliveryStore:
    """The tables below one folder: ``trips``, ``zone_hour`` and ``daily``, and what each delivery holds."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def read(self, spark: SparkSession, table: str) -> DataFrame | None:
        """A table as of the last committed load; None before the first one with trips."""
        if not path_exists(spark, self.path(table)):
            return None
        current = self.current(spark, "date").select(F.col("day").alias("pickup_date"), "load")
        return spark.read.parquet(self.path(table)).join(current, _BY_LOAD, "left_semi").select(*_COLUMNS[table])

    def current(self, spark: SparkSession, kind: str) -> DataFrame:
        """The load that stands for each file or date, as ``file, day, days, load``."""
        schema = "number long, load string, kind string, file string, day date, days array<date>"
        if not path_exists(spark, self.path("commits")):
            return spark.createDataFrame([], schema)
        entries = spark.read.schema(schema).parquet(self.path("commits")).where(F.col("kind") == kind)
        latest = F.row_number().over(Window.partitionBy("file", "day").orderBy(F.desc("number")))
        return entries.withColumn("latest", latest).where("latest = 1").drop("latest")


def load_deliveries(spark: SparkSession, raw: DataFrame, root: str, run_date=None, rules: CleaningRules = CleaningRules(),
                    check: Callable[[DataFrame], None] | None = None) -> list:
    """Load whole delivered files, each in place of its earlier version; returns the dates written.

    ``raw`` has all rows of each file, named by ``source_file``; a row without a file name stops
    the load. A file without valid trips still replaces its earlier version. ``check`` is given
    the stored trips of the touched dates before they are summarised and shown to readers; if it
    raises, readers keep the tables as they were. Loading current versions again changes no row
    but the run date of their summaries.
    """
    day, store, load = parse_date(run_date), DeliveryStore(root), f"load-{uuid.uuid4().hex}"
    named = F.coalesce("source_file", F.raise_error(F.lit("a raw row has no file name")).cast("string"))
    raw = raw.withColumn("source_file", named)

    valid = to_canonical(raw).where(cleaning_filter(rules)).select(*CANONICAL_COLUMNS, "source_file")
    # Derived columns and repeats are left to the trips table, so that each row moves once here.
    held = enrich_trips(valid, rules).select(*CANONICAL_COLUMNS, "pickup_date", "source_file")
    append_partitioned(held.withColumn("load", F.lit(load)), store.path("held"), _BY_LOAD)
    files = raw.select(F.col("source_file").alias("file")).distinct()
    if path_exists(spark, store.path("held")) and not spark.read.parquet(store.path("held")).isEmpty():
        held = spark.read.parquet(store.path("held")).select(*CANONICAL_COLUMNS, "pickup_date", "source_file", "load")
        brought = held.where(F.col("load") == load).groupBy(F.col("source_file").alias("file")).agg(F.collect_set("pickup_date").alias("days"))
        files = files.join(brought, "file", "left")
    else:
        files, held = files.withColumn("days", F.lit(None).cast("array<date>")), None
    # One row for each delivered file: stored, since the steps below and the commit read it.
    files.withColumn("load", F.lit(load)).write.parquet(f"{store.path('delivered')}/{load}")
    files = spark.read.parquet(f"{store.path('delivered')}/{load}")
    before = store.current(spark, "file").select("file", "days", "load")
    touched = files.select("days").union(before.join(files, "file", "left_semi").select("days"))
    days = sorted(row[0] for row in touched.select(F.explode("days")).distinct().collect())

    if days:
        now = before.join(files, "file", "left_anti").union(files.select("file", "days", "load"))
        trips = held.where(F.col("pickup_date").isin(days)).join(now.select(F.col("file").alias("source_file"), "load"), ["source_file", "load"], "left_semi")
        trips = trips.select(*CANONICAL_COLUMNS, "pickup_date").distinct()
        append_partitioned(trips.withColumn("load", F.lit(load)), store.path("trips"), _BY_LOAD, derive=with_fact_columns)
        trips = spark.read.parquet(store.path("trips")).where((F.col("load") == load) & F.col("pickup_date").isin(days)).select(*FACT_COLUMNS)
        if check:
            check(trips)
        for summary, table in ((zone_hour_summary, "zone_hour"), (daily_summary, "daily")):
            append_partitioned(summary(trips, day).withColumn("load", F.lit(load)), store.path(table), _BY_LOAD)

    last = store.current(spark, "file").agg(F.max("number")).first()[0] or 0
    entries = files.select(F.lit("file").alias("kind"), "file", F.lit(None).cast("date").alias("day"), "days")
    dates = spark.range(1).select(F.lit("date").alias("kind"), F.lit(None).cast("string").alias("file"), F.explode(F.lit(days).cast("array<date>")).alias("day"), F.lit(None).cast("array<date>").alias("days"))
    commit = entries.union(dates).select(F.lit(last + 1).cast("long").alias("number"), F.lit(load).alias("load"), "*")
    commit.coalesce(1).write.mode("append").parquet(store.path("commits"))
    return days
