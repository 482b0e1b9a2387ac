"""Brings a stored copy of a trips table in line with its source, date by date.

Both tables are first compared by a checksum of each date's rows, in one aggregate. Only dates
that differ are then compared row by row and replaced; the others are not written at all.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.config import ServingConfig
from tripflow.operators.merge import with_row_hash
from tripflow.session import new_run_dir
from tripflow.sources.jdbc import read_by_hour, replace_dates
from tripflow.sources.lake import replace_date_partitions

Replace = Callable[[DataFrame, list[dt.date | None]], object]


def _dated(days: list[dt.date | None]) -> Column:
    known = F.col("pickup_date").isin([day for day in days if day])
    return known | F.col("pickup_date").isNull() if None in days else known


def _both(source: DataFrame, copy: DataFrame) -> DataFrame:
    """The rows of both tables; ``side`` is 1 for those of the source and -1 for those of the copy."""
    return source.withColumn("side", F.lit(1)).union(copy.select(*source.columns).withColumn("side", F.lit(-1)))


def date_checksums(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Rows of each pickup date on either side, and whether their contents are ``equal``.

    The hashes of all rows are added up for one side and taken away for the other, so order does
    not matter and repeats count. Places of NULLs are hashed too, since a hash alone passes over
    them. Unequal contents are taken for equal with a chance of one in 2**64.
    """
    nulls = F.concat(*[F.col(column).isNull().cast("int").cast("string") for column in source.columns])
    hashed = with_row_hash(_both(source, copy).withColumn("nulls", nulls), [*source.columns, "nulls"], "hash")
    value = F.col("hash").cast("decimal(20,0)")
    return hashed.groupBy("pickup_date").agg(
        F.count_if(F.col("side") == 1).alias("fact_rows"),
        F.count_if(F.col("side") == -1).alias("served_rows"),
        (F.sum(F.when(F.col("side") == 1, value).otherwise(-value)) == 0).alias("equal"),
    ).withColumn("equal", F.col("equal") & (F.col("fact_rows") == F.col("served_rows")))


def count_differences(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Copies of rows that ``copy`` lacks and has too many, for each pickup date. Repeats count, NULL equals NULL."""
    surplus = _both(source, copy).groupBy(*source.columns).agg(F.sum("side").alias("lacking"))
    return surplus.groupBy("pickup_date").agg(
        F.sum(F.greatest("lacking", F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(-F.col("lacking"), F.lit(0))).alias("surplus_rows"),
    )


def sync_dates(spark: SparkSession, source: DataFrame, copy: DataFrame, replace: Replace) -> DataFrame:
    """Make ``copy`` hold exactly the rows of ``source``; return what was found for each pickup date.

    ``replace(rows, days)`` stores ``rows`` in place of all that the copy holds for ``days``. The
    report is stored before anything is replaced. After a failure, a further run finds the dates
    that are still to be replaced. A date of NULL is a date of its own.
    """
    folder = new_run_dir(spark, "sync")
    source.write.parquet(f"{folder}/source")
    source = spark.read.parquet(f"{folder}/source")
    date_checksums(source, copy).write.parquet(f"{folder}/dates")
    dates = spark.read.parquet(f"{folder}/dates")
    days = [row[0] for row in dates.where("not equal").select("pickup_date").collect()]

    found = count_differences(source.where(_dated(days)), copy.where(_dated(days))).withColumnRenamed("pickup_date", "day")
    counts = [F.coalesce(column, F.lit(0)).cast("long").alias(column) for column in ("missing_rows", "surplus_rows")]
    report = dates.join(found, F.col("pickup_date").eqNullSafe(F.col("day")), "left").select(
        "pickup_date", "fact_rows", "served_rows", *counts, F.when(F.col("equal"), "PASS").otherwise("REPAIRED").alias("status")
    )
    report.write.parquet(f"{folder}/report")
    if days:
        replace(source.where(_dated(days)), days)
    return spark.read.parquet(f"{folder}/report")


def sync_lake_table(spark: SparkSession, source: DataFrame, path: str) -> DataFrame:
    """``sync_dates`` for a copy stored as Parquet by pickup date."""
    stored = spark.read.schema(source.schema).parquet(path)
    return sync_dates(spark, source, stored, lambda rows, days: replace_date_partitions(rows, path, days))


def sync_serving_table(spark: SparkSession, source: DataFrame, cfg: ServingConfig) -> DataFrame:
    """``sync_dates`` for the trips table of the serving database; all dates are replaced in one transaction."""
    return sync_dates(spark, source, read_by_hour(spark, cfg, cfg.trips_table), lambda rows, days: replace_dates(rows, cfg, cfg.trips_table, days))
