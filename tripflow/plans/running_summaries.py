"""Summaries and fare fences that late trips update without a recount of their days.

Each batch of trips adds its own states and fare sketches, which are read from then on in place of
its trips. A batch is written under a name of its own and then committed by one small file, so one
that fails half way leaves no trace. Nothing that is stored is changed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.outliers import value_sketches
from tripflow.operators.states import AVERAGES, zone_hour_states
from tripflow.schema import ZONE_HOUR_KEYS
from tripflow.session import path_exists, remove_own_dir
from tripflow.sources.lake import append_partitioned, read_committed

_TRIP_COLUMNS = [*ZONE_HOUR_KEYS, "do_location_id", "passenger_count", "total_amount", "is_airport_trip", *AVERAGES.values()]


@dataclass(frozen=True)
class RunningSummaries:
    """The tables below one folder: ``states`` by date, zone and hour, and ``fares``, sketches by date and zone."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def read(self, spark: SparkSession, table: str) -> DataFrame | None:
        """The rows of all committed batches; None before the first one with trips."""
        return read_committed(spark, self.path(table), self.path("batches"), "write")


def add_trips(trips: DataFrame, root: str, batch: str) -> bool:
    """Add a batch of enriched trips that no earlier batch has; False if this batch was added before.

    Only the trips of the batch are read. One batch is added at a time.
    """
    spark, store, write = trips.sparkSession, RunningSummaries(root), f"write-{uuid.uuid4().hex}"
    if path_exists(spark, store.path("batches")) and not spark.read.parquet(store.path("batches")).where(F.col("batch") == batch).isEmpty():
        return False
    staging = store.path(f"staging/{write}")
    try:
        trips.select(*_TRIP_COLUMNS).write.parquet(staging)
        staged = spark.read.parquet(staging)
        if not staged.isEmpty():
            for rows, table in ((zone_hour_states(staged), "states"), (value_sketches(staged, ["pickup_date", "pu_location_id"]), "fares")):
                append_partitioned(rows.withColumn("write", F.lit(write)), store.path(table), ["pickup_date", "write"])
    finally:
        remove_own_dir(spark, staging)
    spark.range(1).select(F.lit(batch).alias("batch"), F.lit(write).alias("write")).coalesce(1).write.mode("append").parquet(store.path("batches"))
    return True
