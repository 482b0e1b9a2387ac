"""Delivered files whose values are spread differently from those of all other files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.session import new_run_dir

_TIMES = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
_KEYS = ["column_name", "source_file"]


def _value(raw: DataFrame, column: str) -> Column:
    """A value as one type for all columns: numbers sort as numbers, text by code point. NULL stays NULL."""
    is_text = dict(raw.dtypes)[column] == "string"
    number, text = (F.lit(None), F.col(column)) if is_text else (F.col(column), F.lit(None))
    return F.when(F.col(column).isNotNull(), F.struct(number.cast("double").alias("number"), text.cast("string").alias("text")))


def _before(amount: str, keys: list[str]) -> Column:
    """What the earlier ranges of a column hold."""
    return F.sum(amount).over(Window.partitionBy(*keys).orderBy("range")) - F.col(amount)


def delivery_drift(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """For each file and trip column, how far its values lie from those of all other files.

    ``distance`` is the largest difference between the shares of values up to any value, from 0 for
    equal distributions to 1. NULLs are left out of it and compared by their shares instead. It
    is NULL if either side has no value, and so is ``rest_null_share`` for an only file.

    Values are counted before they move. Their running counts are taken within ranges of values,
    to which the totals of earlier ranges are added, so that no task needs to see all values of a
    column. Only values that a file holds, and the points just before them, can be farthest apart.
    """
    columns = [column for column in raw.columns if column not in (*_TIMES, "source_file")]
    values = F.array(*[F.struct(F.lit(column).alias("column_name"), _value(raw, column).alias("value")) for column in columns])
    folder = new_run_dir(spark, "drift")
    counts = raw.select("source_file", F.inline(values)).groupBy(*_KEYS, "value").agg(F.count("*").alias("n"))
    counts.repartitionByRange("column_name", "value").withColumn("range", F.spark_partition_id()).write.parquet(folder)
    counts = spark.read.parquet(folder)

    rows = counts.groupBy(*_KEYS).agg(F.sum("n").alias("file_rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("file_values"))
    column = Window.partitionBy("column_name")
    rows = rows.withColumns({"all_rows": F.sum("file_rows").over(column), "all_values": F.sum("file_values").over(column)})

    known = counts.where("value is not null")
    in_file = known.groupBy("range", *_KEYS).agg(F.sum("n").alias("held"))
    in_all = in_file.groupBy("range", "column_name").agg(F.sum("held").alias("held"))
    in_file = in_file.select("range", *_KEYS, _before("held", _KEYS).alias("file_before"))
    in_all = in_all.select("range", "column_name", _before("held", ["column_name"]).alias("all_before"))
    so_far = Window.partitionBy("range", "column_name").orderBy("value")
    running = known.withColumns({
        "file_to": F.sum("n").over(Window.partitionBy("range", *_KEYS).orderBy("value")),
        "all_to": F.sum("n").over(so_far),
        "equal": F.sum("n").over(Window.partitionBy("range", "column_name", "value")),
    }).join(in_file, ["range", *_KEYS]).join(in_all, ["range", "column_name"]).join(rows, _KEYS)

    def apart(file: Column, everything: Column) -> Column:
        rest = F.try_divide(everything - file, F.col("all_values") - F.col("file_values"))
        return F.abs(file / F.col("file_values") - rest)

    file, everything = F.col("file_before") + F.col("file_to"), F.col("all_before") + F.col("all_to")
    farthest = F.greatest(apart(file, everything), apart(file - F.col("n"), everything - F.col("equal")))
    distances = running.groupBy(*_KEYS).agg(F.max(farthest).alias("distance"))
    nulls, all_nulls = F.col("file_rows") - F.col("file_values"), F.col("all_rows") - F.col("all_values")
    return rows.join(distances, _KEYS, "left").select(
        "source_file", "column_name", "file_rows", (nulls / F.col("file_rows")).alias("null_share"),
        F.try_divide(all_nulls - nulls, F.col("all_rows") - F.col("file_rows")).alias("rest_null_share"), "distance")
