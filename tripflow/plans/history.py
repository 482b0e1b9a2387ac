"""The figures of each day as they stood after every delivery that changed them.

Each batch of landings writes its rows under a name of its own and is then committed by one
small file. Readers follow the commits, so a batch that fails half way leaves no trace and can
be recorded again. Nothing that is stored is changed.

What is kept of each landing, pickup date and zone are sums and counts. A late delivery is added
to these; earlier trips are read only to tell which trips are new, and only for its dates.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.config import CleaningRules
from tripflow.operators.cleaning import cleaning_filter, to_canonical
from tripflow.operators.enrich import enrich_trips
from tripflow.operators.merge import rows_not_in
from tripflow.schema import CANONICAL_COLUMNS
from tripflow.session import remove_own_dir
from tripflow.sources.lake import append_partitioned, read_committed

_TURN = ["landed_at", "landing_id"]
_BY_BATCH = ["pickup_date", "batch"]
HISTORY_COLUMNS = ["pickup_date", "version", "landing_id", "landed_at", "new_trips", "total_trips", "total_revenue", "avg_fare", "active_pickup_zones"]


@dataclass(frozen=True)
class FiguresHistory:
    """The tables below one folder: ``trips``, ``zones``, ``versions`` and the recorded ``landings``."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def read(self, spark: SparkSession, table: str) -> DataFrame | None:
        """The rows of all committed batches; None if no batch has written the table."""
        return read_committed(spark, self.path(table), self.path("landings"))


def day_versions(zones: DataFrame) -> DataFrame:
    """The running figures of each pickup date after each landing, from sums for each landing, date and zone."""
    seen_first = F.row_number().over(Window.partitionBy("pickup_date", "pu_location_id").orderBy(*_TURN)) == 1
    landings = zones.withColumn("is_new", seen_first).groupBy("pickup_date", *_TURN, "batch").agg(
        F.sum("trips").alias("new_trips"), F.sum("revenue").alias("revenue"), F.sum("fares").alias("fares"), F.count_if("is_new").alias("zones"))
    so_far = Window.partitionBy("pickup_date").orderBy(*_TURN)
    return landings.select(
        "pickup_date", F.row_number().over(so_far).alias("version"), "landing_id", "landed_at", "new_trips",
        F.sum("new_trips").over(so_far).alias("total_trips"), F.sum("revenue").over(so_far).alias("total_revenue"),
        (F.sum("fares").over(so_far) / F.sum("new_trips").over(so_far)).alias("avg_fare"),
        F.sum("zones").over(so_far).alias("active_pickup_zones"), "batch")


def record_landings(spark: SparkSession, landings: DataFrame, raw: DataFrame, root: str, rules: CleaningRules = CleaningRules()) -> bool:
    """Add the versions that new landings bring; False if all of them are recorded already.

    A landing brings the valid trips of the file it names. Trips that an earlier landing brought
    are not new, and a landing without new trips for a date adds no version of it. Landings take
    effect by time and id; one that precedes a recorded landing stops the call, as it would
    change stored versions. One batch is recorded at a time.
    """
    store, batch = FiguresHistory(root), f"batch-{uuid.uuid4().hex}"
    recorded = store.read(spark, "landings")
    if recorded is not None:
        landings = landings.join(recorded.select("landing_id"), "landing_id", "left_anti")
        last, first = recorded.agg(F.max(F.struct(*_TURN))).first()[0], landings.agg(F.min(F.struct(*_TURN))).first()[0]
        if first and first < last:
            raise ValueError(f"landing {first.landing_id} precedes the recorded landing {last.landing_id}")
    if landings.isEmpty():
        return False

    turns = landings.groupBy(F.col("file_name").alias("source_file")).agg(F.min(F.struct(*_TURN)).alias("turn"))
    valid = to_canonical(raw).where(cleaning_filter(rules)).join(turns, "source_file")
    brought = enrich_trips(valid.groupBy(*CANONICAL_COLUMNS).agg(F.min("turn").alias("turn")), rules)
    staging = f"{store.path('staging')}/{batch}"
    try:
        new = _staged(brought.select(*CANONICAL_COLUMNS, "pickup_date", "turn.*", F.lit(batch).alias("batch")), f"{staging}/brought")
        known = store.read(spark, "trips")
        if known is not None:
            new = _staged(rows_not_in(new, known.where(F.col("pickup_date").isin(_days(new))), CANONICAL_COLUMNS), f"{staging}/new")
        days = _days(new)
        if days:
            zones = _staged(new.groupBy("pickup_date", "pu_location_id", *_TURN, "batch").agg(
                F.count("*").alias("trips"), F.sum("total_amount").alias("revenue"), F.sum("fare_amount").alias("fares")), f"{staging}/zones")
            earlier = store.read(spark, "zones")
            all_zones = zones if earlier is None else zones.unionByName(earlier.where(F.col("pickup_date").isin(days)))
            append_partitioned(day_versions(all_zones).where(F.col("batch") == batch), store.path("versions"), _BY_BATCH)
            append_partitioned(zones, store.path("zones"), _BY_BATCH)
            append_partitioned(new, store.path("trips"), _BY_BATCH)
    finally:
        remove_own_dir(spark, staging)
    landings.select(*_TURN, F.lit(batch).alias("batch")).coalesce(1).write.mode("append").parquet(store.path("landings"))
    return True


def _staged(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _days(rows: DataFrame) -> list:
    return [row[0] for row in rows.select("pickup_date").distinct().collect()]
