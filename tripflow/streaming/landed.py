"""Incremental intake of landed raw files with Structured Streaming.

The landing folder (see ``tripflow.sources.landing``) is read as a file
stream. The stream's checkpoint records which files were read, so a restart
resumes where it stopped. Each micro-batch is handled in ``foreachBatch``:

* a log of ingested landings, written per batch id, keeps a file that is landed
  again (same landing path, new physical files) from being taken in twice, while
  the part files of one landing may be spread over several batches;
* outputs are written per batch id with overwrite, so a batch replayed after a
  failure replaces its own earlier output instead of adding to it.

The zone-hour summary is kept without a watermark or streaming state: late
trips must update groups of any age and no row may be dropped, and the exact
distinct counts and whole-row deduplication need all stored trips of a date.
Each micro-batch therefore runs the batch load, whose anti-join and
recomputation read only the touched date partitions of the lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.plans.load import LakeLayout, load_batch, read_trips
from tripflow.schema import RAW_SCHEMA, ZONE_HOUR_COLUMNS
from tripflow.session import path_exists
from tripflow.sources.landing import LANDING_PREFIX, folder_values, landed_schema

# Files read per micro-batch; bounds the size of one batch on a large backlog.
# Each batch of the summary stream recomputes the summaries of every pickup date
# it touches, so batches should be large: with monthly files of tens of MB, 256
# files make batches of several GB and keep recomputation per file small.
MAX_FILES_PER_TRIGGER = 256


def read_landed_stream(spark: SparkSession, landing_root: str, max_files: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Landed raw rows as a stream, with their logical landing path."""
    stream = (
        spark.readStream.schema(landed_schema())
        .option("maxFilesPerTrigger", max_files)
        .option("ignoreMissingFiles", "true")
        .parquet(landing_root)
    )
    # All part files that one landing wrote carry the same id in their names.
    landing = F.regexp_extract(F.col("_metadata.file_name"), r"^part-\d+-([0-9a-f-]{36})", 1)
    stream = stream.withColumn("landing_id", landing).withColumns(folder_values())
    path = F.concat_ws("/", F.lit(LANDING_PREFIX), "landing_year", "landing_month", "landing_day", "source_file")
    raw_cols = [f.name for f in RAW_SCHEMA.fields]
    return stream.select(*raw_cols, path.alias("landing_path"), "landing_id")


def _first_landings_only(spark: SparkSession, batch: DataFrame, log_dir: str, batch_id: int) -> DataFrame:
    """Keep the rows of each path's first landing, and log the landings that are new in this batch."""
    landings = batch.groupBy("landing_path").agg(F.min("landing_id").alias("landing_id")).collect()
    first = {row["landing_path"]: row["landing_id"] for row in landings}
    known: dict[str, str] = {}
    if first and path_exists(spark, log_dir):
        earlier = spark.read.parquet(log_dir).where(F.col("batch_id") < batch_id)
        earlier = earlier.where(F.col("landing_path").isin(list(first)))
        known = {row["landing_path"]: row["landing_id"] for row in earlier.collect()}
    new = [(path, landing) for path, landing in first.items() if path not in known]
    log = spark.createDataFrame(new, "landing_path string, landing_id string")
    log.write.mode("overwrite").parquet(f"{log_dir}/batch_id={batch_id}")
    taken = spark.createDataFrame(list((first | known).items()), "landing_path string, landing_id string")
    return batch.join(taken, ["landing_path", "landing_id"], "left_semi").drop("landing_id")


def ingest_new_files(spark: SparkSession, landing_root: str, sink_dir: str, checkpoint_dir: str,
                     max_files: int = MAX_FILES_PER_TRIGGER) -> None:
    """Take in every newly landed file exactly once and stop when none is left.

    Rows go unchanged to ``<sink_dir>/data``, with their landing path; repeats
    inside a file are kept (deduplication belongs to cleaning).
    """
    log_dir = f"{sink_dir}/_ingested"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = _first_landings_only(spark, batch, log_dir, batch_id)
        rows.write.mode("overwrite").parquet(f"{sink_dir}/data/batch_id={batch_id}")

    query = (
        read_landed_stream(spark, landing_root, max_files)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_ingested(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Everything ingested so far."""
    cols = [f.name for f in RAW_SCHEMA.fields] + ["landing_path"]
    schema = T.StructType(RAW_SCHEMA.fields + [T.StructField("landing_path", T.StringType())])
    if not path_exists(spark, f"{sink_dir}/data"):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{sink_dir}/data").select(*cols)


def maintain_zone_hour_summary(spark: SparkSession, landing_root: str, lake_root: str, checkpoint_dir: str,
                               run_date=None, max_files: int = MAX_FILES_PER_TRIGGER) -> None:
    """Keep the lake's trips and summaries current as raw files land.

    Each micro-batch of newly landed rows is loaded with ``load_batch``: trips
    not yet stored are appended and the zone-hour and daily summaries of every
    touched pickup date are recomputed from all stored trips, so a trip seen in a
    later file counts once and late trips update their earlier groups. Both
    steps are idempotent, so a replayed batch changes nothing.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        load_batch(spark, batch.drop("landing_path", "landing_id"), lake_root, run_date)

    query = (
        read_landed_stream(spark, landing_root, max_files)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_zone_hour(spark: SparkSession, lake_root: str) -> DataFrame:
    """The zone-hour summary the stream maintains."""
    return spark.read.parquet(LakeLayout(lake_root).zone_hour).select(*ZONE_HOUR_COLUMNS)


def read_stored_trips(spark: SparkSession, lake_root: str) -> DataFrame:
    """The trip fact the stream maintains."""
    return read_trips(spark, LakeLayout(lake_root))
