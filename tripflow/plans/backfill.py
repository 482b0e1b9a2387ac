"""Loading a backlog of landed files at once, with a report as if each had been loaded alone."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.config import CleaningRules, parse_date
from tripflow.operators.cleaning import cleaning_filter, to_canonical
from tripflow.operators.enrich import add_metrics, speed_ok
from tripflow.plans.load import LakeLayout, recompute_summaries
from tripflow.schema import CANONICAL_COLUMNS, FACT_COLUMNS, TRIP_PARTITIONS, ZONE_HOUR_KEYS
from tripflow.session import path_exists, remove_own_dir
from tripflow.sources.lake import append_partitioned
from tripflow.sources.landing import run_date_from_path

COUNTS = ["raw_rows", "cleaned_rows", "fact_rows", "zone_hour_rows", "daily_rows", "new_trips"]


def backfill(spark: SparkSession, landings: DataFrame, raw: DataFrame, lake_root: str, run_date=None,
             rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Fill an empty lake from all landed files; return one stored report row for each landing.

    Landings count as runs in order of ``landed_at`` and ``landing_id``. Each run's counts are
    those of its file alone. A trip in several files is new in the first run that brings it,
    so ``new_trips`` adds up to the stored trips; a file that lands again brings nothing new.
    Files that never landed are left out, and a landing without rows counts 0.

    All files are cleaned in one pass, and each trip is credited to its first landing by one
    shuffle on its columns, in which its copies are one row for each file.
    """
    layout = LakeLayout(lake_root)
    if path_exists(spark, layout.trips):
        raise FileExistsError(f"{layout.trips} holds trips already; a backfill fills an empty lake")
    turns = landings.groupBy(F.col("file_name").alias("source_file")).agg(F.min(F.struct("landed_at", "landing_id")).alias("turn"))
    landed = raw.join(turns, "source_file")
    valid = to_canonical(landed).where(cleaning_filter(rules)).select(*CANONICAL_COLUMNS, "source_file", "turn")
    copies = add_metrics(valid.dropDuplicates([*CANONICAL_COLUMNS, "source_file"])).withColumn("is_fact", speed_ok(rules))
    first = F.row_number().over(Window.partitionBy(*CANONICAL_COLUMNS).orderBy("turn")) == 1

    staging = f"{layout.staging}/{uuid.uuid4().hex}"
    try:
        copies.withColumn("is_new", first & F.col("is_fact")).drop("turn").write.parquet(staging)
        staged = spark.read.parquet(staging)
        new = staged.where("is_new").select(*FACT_COLUMNS)
        days = sorted(row[0] for row in new.select("pickup_date").distinct().collect())
        if days:
            append_partitioned(new, layout.trips, TRIP_PARTITIONS)
            recompute_summaries(spark, layout, days, parse_date(run_date))
        counts = staged.groupBy("source_file").agg(
            F.count("*").alias("cleaned_rows"),
            F.count_if("is_fact").alias("fact_rows"),
            F.count_distinct(F.when(F.col("is_fact"), F.struct(*ZONE_HOUR_KEYS))).alias("zone_hour_rows"),
            F.count_distinct(F.when(F.col("is_fact"), F.col("pickup_date"))).alias("daily_rows"),
            F.count_if("is_new").alias("new_trips"),
        )
        rows = landed.groupBy("source_file", "turn").agg(F.count("*").alias("raw_rows")).join(counts, "source_file", "left")
        runs = landings.join(run_date_from_path(landings).select("landing_id", "run_date"), "landing_id").join(rows, F.col("file_name") == rows["source_file"], "left")
        again = F.col("landing_id") != F.col("turn.landing_id")
        runs = runs.withColumn("new_trips", F.when(again, 0).otherwise(F.col("new_trips")))
        report = runs.select("landing_id", "object_path", "run_date", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in COUNTS])
        report.write.parquet(f"{lake_root.rstrip('/')}/landing_runs")
    finally:
        remove_own_dir(spark, staging)
    return spark.read.parquet(f"{lake_root.rstrip('/')}/landing_runs")
