"""Partitioned Parquet lake tables: replace, create-or-upsert and append.

Writes that replace partitions use dynamic partition overwrite as a writer
option, so only the partitions present in the written data change and the
session's settings are left alone. Merged rows are written to a staging folder
first, because overwriting a partition that the same job is reading would lose
it if the job failed half way.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.merge import assert_unique_keys, upsert
from tripflow.session import path_exists, remove_own_dir


def _cluster(df: DataFrame, cols, derive: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Cluster rows by partition values for writing.

    The rebalance hint lets adaptive execution split a partition value that holds
    a large share of the rows over several tasks and merge small ones, so one hot
    date neither lands in a single task nor leaves thousands of tiny files. Columns
    that ``derive`` adds are computed where the rows are written and need not move.
    """
    clustered = df.hint("rebalance", *cols) if cols else df
    return derive(clustered) if derive else clustered


def write_partitioned(df: DataFrame, path: str, partition_cols, fmt: str = "parquet",
                      derive: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Create or replace the table at ``path``: all data and schema are replaced.

    Rows are clustered by the partition columns before writing, so each task
    writes few files per partition instead of one per partition per task.
    ``derive`` may add columns to the clustered rows.
    """
    cols = list(partition_cols)
    (_cluster(df, cols, derive).write.format(fmt).mode("overwrite").partitionBy(*cols).save(path))


def write_quarantine(rejected: DataFrame, path: str, partition_cols=("reason",)) -> None:
    """Replace the quarantine table at ``path`` with rejected rows, one folder per reason.

    A reason holding a large share of the rows, such as repeated copies, is
    split over several writing tasks by the rebalance hint.
    """
    write_partitioned(rejected, path, list(partition_cols))


def overwrite_partitions(df: DataFrame, path: str, partition_cols, fmt: str = "parquet") -> None:
    """Replace only the partitions present in ``df``; other partitions stay."""
    cols = list(partition_cols)
    (_cluster(df, cols).write.format(fmt).mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy(*cols).save(path))


def replace_date_partitions(df: DataFrame, path: str, days, column: str = "pickup_date") -> None:
    """Replace all rows of these dates by ``df``; the partitions of other dates stay as they are.

    A date without rows in ``df`` keeps an empty partition.
    """
    filled = {row[0] for row in df.select(column).distinct().collect()}
    if filled:
        overwrite_partitions(df, path, [column])
    for day in set(days) - filled:
        name = "__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat()
        df.drop(column).limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={name}")


def append_partitioned(df: DataFrame, path: str, partition_cols, fmt: str = "parquet",
                       derive: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Add rows to the table at ``path``; ``derive`` may add columns to the clustered rows."""
    cols = list(partition_cols)
    _cluster(df, cols, derive).write.format(fmt).mode("append").partitionBy(*cols).save(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


def read_committed(spark: SparkSession, path: str, commits: str, by: str = "batch") -> DataFrame | None:
    """The rows at ``path`` whose ``by`` is listed at ``commits``; None if either was never written."""
    if not path_exists(spark, commits) or not path_exists(spark, path):
        return None
    return spark.read.parquet(path).join(spark.read.parquet(commits).select(by).distinct(), by, "left_semi")


def _partition_filter(df: DataFrame, partition_cols, values: list[tuple]):
    """Filter selecting exactly the listed partition value tuples (prunes the scan)."""
    cond = None
    for v in values:
        term = None
        for c, x in zip(partition_cols, v):
            t = F.col(c).isNull() if x is None else (F.col(c) == F.lit(x))
            term = t if term is None else term & t
        cond = term if cond is None else cond | term
    return cond if cond is not None else F.lit(False)


def touched_partitions(df: DataFrame, partition_cols) -> list[tuple]:
    """Distinct partition values of a batch: a small list, one entry per partition."""
    return [tuple(r) for r in df.select(*partition_cols).distinct().collect()]


def write_or_merge(spark: SparkSession, df: DataFrame, path: str, keys, partition_cols,
                   staging_root: str | None = None) -> str:
    """Create the partitioned table when absent, otherwise upsert into it by key.

    Keys must determine the partition (the partition columns are among the
    keys), so an updated row never leaves an old copy in another partition. Only
    partitions touched by the source are read, merged, staged and rewritten. A
    source repeating a key raises before the table is touched. Returns 'created'
    or 'merged'.
    """
    keys, parts = list(keys), list(partition_cols)
    if not set(parts) <= set(keys):
        raise ValueError("partition columns must be part of the upsert keys")
    staging = f"{staging_root or path.rstrip('/') + '.staging'}/{uuid.uuid4().hex}"
    try:
        # The source is computed once: the key check, the touched partitions and
        # the merge all read this staged copy.
        df.write.mode("overwrite").parquet(f"{staging}/source")
        source = spark.read.parquet(f"{staging}/source")
        assert_unique_keys(source, keys)
        if not table_exists(spark, path):
            write_partitioned(source, path, parts)
            return "created"
        touched = touched_partitions(source, parts)
        target = spark.read.parquet(path)
        target = target.where(_partition_filter(target, parts, touched))
        merged = upsert(target, source.select(*target.columns), keys, check_keys=False)
        merged.write.mode("overwrite").parquet(f"{staging}/merged")
        overwrite_partitions(spark.read.parquet(f"{staging}/merged"), path, parts)
    finally:
        remove_own_dir(spark, staging)
    return "merged"


def write_processed(df: DataFrame, root: str, output_container: str = "processed",
                    partition_cols=("pickup_date",)) -> str:
    """Write the enriched trip fact as Parquet under ``<root>/<output_container>``.

    Laid out by pickup date; rewriting replaces the earlier content.
    """
    path = f"{root.rstrip('/')}/{output_container}/trips"
    write_partitioned(df, path, list(partition_cols))
    return path
