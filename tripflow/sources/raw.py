"""Reading delivered and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.schema import RAW_SCHEMA

_WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _stored_type(field: T.StructField, delivered: dict[str, T.DataType]) -> T.DataType:
    """The type to read a column with, so that narrower stored types are widened by the scan."""
    if isinstance(field.dataType, _WHOLE):
        return T.LongType()
    if isinstance(field.dataType, T.DoubleType) and isinstance(delivered.get(field.name.lower()), T.LongType):
        return T.LongType()
    return field.dataType


def read_raw(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read raw trip records as delivered, with the columns and types of ``RAW_SCHEMA``.

    Deliveries may store whole numbers as INT or BIGINT, spell column names in another
    letter case, and lack columns, which are NULL then. Whole numbers beyond the declared
    type are NULL. ``source_file`` is the name of the file a row was read from, unless the
    file has that column. Zone-less timestamps stay ``timestamp_ntz``.

    One file's footer tells whether fractional columns were delivered as BIGINT. Files that
    differ in this cannot be read by one scan and fail; read them apart and union them.
    """
    paths = [path] if isinstance(path, str) else list(path)
    delivered = {f.name.lower(): f.dataType for f in spark.read.parquet(*paths).schema}
    stored = T.StructType([T.StructField(f.name, _stored_type(f, delivered)) for f in RAW_SCHEMA])
    rows = spark.read.schema(stored).parquet(*paths)
    columns = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in RAW_SCHEMA if f.name != "source_file"]
    return rows.select(*columns, F.coalesce("source_file", "_metadata.file_name").alias("source_file"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
