"""The trip load: clean, enrich, store, summarise and serve, safe to repeat.

Trips have no key, so a trip's identity is its 19 canonical columns. A batch is
cleaned and enriched once and staged in the shared work folder; its trips that
are not yet stored (an anti-join on all canonical columns against only the
touched date partitions) are appended to the lake; then the zone-hour and daily
summaries of every touched date are recomputed from all stored trips of that
date, because averages and distinct counts cannot be added up across batches.
Re-running a batch appends nothing and rewrites the same summary rows.

Row counts are taken with ``Observation``s during the writes, so the load runs
no count-only jobs.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripflow.config import CleaningRules, ServingConfig, parse_date
from tripflow.operators.cleaning import clean_trips
from tripflow.functions.trip_metrics import calendar_parts
from tripflow.operators.enrich import enrich_trips, serving_projection, with_fact_columns
from tripflow.operators.merge import multiset_difference, rows_not_in
from tripflow.operators.summaries import daily_summary, zone_hour_summary
from tripflow.schema import CANONICAL_COLUMNS, FACT_COLUMNS, SUMMARY_PARTITIONS, TRIP_PARTITIONS
from tripflow.session import path_exists, remove_own_dir
from tripflow.sources.jdbc import append_once, read_by_hour, read_jdbc, replace_dates
from tripflow.sources.lake import append_partitioned, overwrite_partitions


@dataclass(frozen=True)
class LakeLayout:
    """Folders of the lake tables under one root."""

    root: str

    @property
    def trips(self) -> str:
        return f"{self.root.rstrip('/')}/trips"

    @property
    def zone_hour(self) -> str:
        return f"{self.root.rstrip('/')}/agg_zone_hour"

    @property
    def daily(self) -> str:
        return f"{self.root.rstrip('/')}/metrics_daily"

    @property
    def runs(self) -> str:
        return f"{self.root.rstrip('/')}/load_runs"

    @property
    def staging(self) -> str:
        return f"{self.root.rstrip('/')}/_staging"


@dataclass
class LoadResult:
    """What one load did: counts, touched dates and whether serving ran."""

    run_date: dt.date
    counts: dict = field(default_factory=dict)
    touched_dates: list = field(default_factory=list)
    served: bool = False


def observed_rows(obs: Observation) -> int:
    """Row count an Observation collected during a write.

    Adaptive execution replaces a branch it has proven empty with an empty
    relation, and the observation node goes with it; no metrics then means no
    rows, and their missing schema fails an assertion. Any other failure is raised.
    """
    try:
        return int(obs.get.get("rows", 0))
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "AssertionError":
            raise
        return 0


def _in_days(df: DataFrame, days: list[dt.date], by_parts: bool) -> DataFrame:
    """Filter to the listed dates.

    On the trips table the test is written over its year/month/day partition
    columns only, so file listing prunes every other partition folder before
    any file is opened.
    """
    if not days:
        return df.where(F.lit(False))
    if not by_parts:
        return df.where(F.col("pickup_date").isin(days))
    day_key = F.col("pickup_year") * 10000 + F.col("pickup_month") * 100 + F.col("pickup_day")
    return df.where(day_key.isin([d.year * 10000 + d.month * 100 + d.day for d in days]))


def read_trips(spark: SparkSession, layout: LakeLayout) -> DataFrame:
    return spark.read.parquet(layout.trips).select(*FACT_COLUMNS)


def stored_trips_for(spark: SparkSession, layout: LakeLayout, days: list[dt.date]) -> DataFrame | None:
    if not path_exists(spark, layout.trips):
        return None
    return _in_days(read_trips(spark, layout), days, by_parts=True)


def recompute_summaries(spark: SparkSession, layout: LakeLayout, days: list[dt.date], run_date,
                        exact_zones: bool = False) -> tuple[int, int]:
    """Rewrite the zone-hour and daily partitions of the given dates from stored trips."""
    trips = stored_trips_for(spark, layout, days) if days else None
    if trips is None:
        return 0, 0
    zh_obs, daily_obs = Observation("zone_hour"), Observation("daily")
    zh = zone_hour_summary(trips, run_date).observe(zh_obs, F.count(F.lit(1)).alias("rows"))
    overwrite_partitions(zh, layout.zone_hour, SUMMARY_PARTITIONS)
    daily = daily_summary(trips, run_date, exact_zones).observe(daily_obs, F.count(F.lit(1)).alias("rows"))
    overwrite_partitions(daily, layout.daily, SUMMARY_PARTITIONS)
    return observed_rows(zh_obs), observed_rows(daily_obs)


def load_batch(spark: SparkSession, raw: DataFrame, lake_root: str, run_date=None,
               serving: ServingConfig = ServingConfig(), rules: CleaningRules = CleaningRules()) -> LoadResult:
    """Load one batch of raw trip records into the lake (and serving tables).

    Steps: clean and enrich the batch and stage it; append its not-yet-stored
    trips to the trips table (partitioned by pickup year, month and day);
    recompute the summaries of its dates (partitioned by pickup date); then, when
    a serving connection is configured, append the missing serving trips and
    refresh the serving summaries of those dates. The run's row counts are kept
    in the lake by run date.
    """
    day = parse_date(run_date)
    layout = LakeLayout(lake_root)
    result = LoadResult(run_date=day)
    obs_raw, obs_clean, obs_fact, obs_new = (Observation(n) for n in ("raw", "clean", "fact", "new"))

    observed_raw = raw.observe(obs_raw, F.count(F.lit(1)).alias("rows"))
    cleaned = clean_trips(observed_raw, rules).observe(obs_clean, F.count(F.lit(1)).alias("rows"))
    fact = enrich_trips(cleaned, rules).observe(obs_fact, F.count(F.lit(1)).alias("rows"))

    staging = f"{layout.staging}/{uuid.uuid4().hex}"
    try:
        # Staging cuts the lineage back to the raw files: later steps read a
        # written table instead of recomputing the cleaning after a lost executor.
        # Derived columns are left out until the trips are stored.
        fact.select(*CANONICAL_COLUMNS).write.mode("overwrite").parquet(staging)
        staged = spark.read.parquet(staging).select(*CANONICAL_COLUMNS)
        # The touched dates: one small list, read from a single staged column.
        days = sorted(r[0] for r in staged.select(calendar_parts()["pickup_date"]).distinct().collect() if r[0] is not None)
        result.touched_dates = days

        if days:  # a batch without valid trips must not leave a trips table without files
            stored = stored_trips_for(spark, layout, days)
            new = staged if stored is None else rows_not_in(staged, stored, CANONICAL_COLUMNS)
            new = new.observe(obs_new, F.count(F.lit(1)).alias("rows"))
            dated = new.withColumns({c: calendar_parts()[c] for c in TRIP_PARTITIONS})
            append_partitioned(dated, layout.trips, TRIP_PARTITIONS, derive=with_fact_columns)

        zh_rows, daily_rows = recompute_summaries(spark, layout, days, day)

        if serving.enabled and days:
            refresh_serving(spark, layout, days, serving)
            result.served = True
    finally:
        remove_own_dir(spark, staging)

    result.counts = {
        "raw_rows": observed_rows(obs_raw),
        "cleaned_rows": observed_rows(obs_clean),
        "fact_rows": observed_rows(obs_fact),
        "new_trip_rows": observed_rows(obs_new) if days else 0,
        "zone_hour_rows": zh_rows,
        "daily_rows": daily_rows,
    }
    _store_counts(spark, layout, result)
    return result


def _store_counts(spark: SparkSession, layout: LakeLayout, result: LoadResult) -> None:
    """Keep the run's counts in the lake; those of an earlier load of the same run date are replaced."""
    names = ["raw_rows", "cleaned_rows", "fact_rows", "zone_hour_rows", "daily_rows"]
    counts = spark.range(1).select(*[F.lit(result.counts[n]).cast("bigint").alias(n) for n in names], F.lit(result.run_date).alias("run_date"))
    overwrite_partitions(counts, layout.runs, ["run_date"])


def new_serving_rows(projected: DataFrame, served: DataFrame) -> DataFrame:
    """Projected trips the serving table does not already hold, as a multiset.

    Two distinct trips can look identical in the 18 served columns, so this is a
    multiset difference, not a set difference.
    """
    cols = list(projected.columns)
    return multiset_difference(projected, served.select(*cols), cols)


def refresh_summary(current: DataFrame, fresh: DataFrame, key: str = "pickup_date") -> DataFrame:
    """Rows of ``current`` whose key does not occur in ``fresh``, plus all of ``fresh``."""
    fresh_keys = fresh.select(key).distinct()
    kept = current.join(fresh_keys, current[key].eqNullSafe(fresh_keys[key]), "left_anti")
    return kept.unionByName(fresh.select(*current.columns))


# How databases say that a table is missing.
_NO_TABLE = ("does not exist", "doesn't exist", "Invalid object name", "not found in database")


def serving_frame(spark: SparkSession, serving: ServingConfig, table: str, like: DataFrame) -> DataFrame:
    """A serving table, or no rows if it is not there yet. Any other failure stops the load."""
    try:
        return (read_by_hour if "pickup_hour" in like.columns else read_jdbc)(spark, serving, table)
    except Exception as error:
        if not any(words in str(error) for words in _NO_TABLE):
            raise
        return spark.createDataFrame([], like.schema)


def refresh_serving(spark: SparkSession, layout: LakeLayout, days: list[dt.date], serving: ServingConfig) -> None:
    """Bring the serving tables in line with the lake for the touched dates.

    Trips: append only the projected trips that the serving table lacks for those
    dates, each once even if a writing task is repeated.
    Summaries: replace the rows of the touched dates in one transaction each, so
    that other dates stay as they are and a failure leaves the old rows.
    """
    projected = serving_projection(stored_trips_for(spark, layout, days))
    current = serving_frame(spark, serving, serving.trips_table, projected)
    current = current.where(F.col("pickup_date").isin(days))
    append_once(new_serving_rows(projected, current), serving, serving.trips_table, uuid.uuid4().hex)

    for table, path in ((serving.zone_hour_table, layout.zone_hour), (serving.daily_table, layout.daily)):
        fresh = spark.read.parquet(path).where(F.col("pickup_date").isin(days))
        replace_dates(_text_stamps(fresh), serving, table, days)


def _text_stamps(df: DataFrame) -> DataFrame:
    """Serving tables keep run-date stamps as YYYY-MM-DD text."""
    out = df
    for c in ("report_date", "metric_date"):
        if c in df.columns:
            out = out.withColumn(c, F.date_format(F.col(c), "yyyy-MM-dd"))
    return out
