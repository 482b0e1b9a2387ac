"""Landing of delivered raw files and the lineage read from landing paths.

Delivered files are stored under ``<root>/landing_year=YYYY/landing_month=MM/
landing_day=DD/source_file=<name>/``; the logical landing path of a file is
``taxi-landing/YYYY/MM/DD/<name>``. Year and month come from the file name;
the day folder is always 01, and names that cannot be read fall back to
2024/01 with the rows flagged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.config import parse_date
from tripflow.functions.dates import month_of_file, named_month
from tripflow.schema import RAW_SCHEMA
from tripflow.sources.lake import overwrite_partitions

LANDING_PREFIX = "taxi-landing"
LANDING_PARTITIONS = ["landing_year", "landing_month", "landing_day", "source_file"]


def landed_schema() -> T.StructType:
    """Columns of landed files: the raw columns, the fallback flag and the folder values.

    Folder values are read as text exactly as written, so a month folder ``1`` or
    ``001`` is not turned into a number and padded.
    """
    fields = [f for f in RAW_SCHEMA.fields if f.name != "source_file"]
    fields += [T.StructField("fallback", T.BooleanType())]
    fields += [T.StructField(c, T.StringType()) for c in LANDING_PARTITIONS]
    return T.StructType(fields)


def landing_columns(file_col: str = "source_file", prefix: str = LANDING_PREFIX) -> dict[str, Column]:
    year, month, fallback = month_of_file(F.col(file_col))
    day = F.lit("01")
    return {
        "landing_year": year,
        "landing_month": month,
        "landing_day": day,
        "landing_path": F.concat_ws("/", F.lit(prefix), year, month, day, F.col(file_col)),
        "fallback": fallback,
    }


def land_raw(raw: DataFrame, root: str, file_col: str = "source_file") -> None:
    """Store raw rows under year/month/day/file landing folders.

    Uses dynamic partition overwrite, so landing a file again replaces exactly
    that file's earlier rows and leaves every other landed file alone. Rows that
    fell back to the default date carry ``fallback = true``. A row without a file
    name stops the landing, since such rows would replace those of other files.
    """
    named = F.coalesce(F.col(file_col), F.raise_error(F.lit("a raw row has no file name")).cast("string"))
    landed = raw.withColumn("source_file", named)
    cols = landing_columns()
    landed = landed.withColumns({k: cols[k] for k in ("landing_year", "landing_month", "landing_day", "fallback")})
    overwrite_partitions(landed, root, LANDING_PARTITIONS)


def folder_values() -> dict[str, Column]:
    """The values that name the landing folders, as written: an empty value's folder reads as NULL."""
    return {c: F.coalesce(F.col(c), F.lit("")) for c in LANDING_PARTITIONS}


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed file: landing folders, logical path, fallback flag and records."""
    landed = spark.read.schema(landed_schema()).parquet(root).withColumns(folder_values())
    return (
        landed.groupBy(*LANDING_PARTITIONS)
        .agg(F.count(F.lit(1)).alias("records"), F.bool_or("fallback").alias("fallback"))
        .select("source_file", "landing_year", "landing_month", "landing_day", "fallback", "records")
    )


def run_date_from_path(landings: DataFrame, fallback_date="2024-01-01", path_col: str = "object_path",
                       param_col: str = "run_date_param") -> DataFrame:
    """Run date of each landing: a valid YYYY-MM-DD parameter, else the date of the
    year/month/day folders before the file name, else the fallback date."""
    fallback = parse_date(fallback_date)
    param = F.trim(F.col(param_col))
    strict = r"^\d{4}-\d{2}-\d{2}$"
    from_param = F.when(param.rlike(strict), F.to_date(F.try_to_timestamp(param, F.lit("yyyy-MM-dd"))))
    folders = F.regexp_extract(F.col(path_col), r"(?:^|/)(\d{4})/(\d{2})/(\d{2})/[^/]+$", 0)
    ymd = F.concat_ws(
        "-",
        F.regexp_extract(F.col(path_col), r"(?:^|/)(\d{4})/(\d{2})/(\d{2})/[^/]+$", 1),
        F.regexp_extract(F.col(path_col), r"(?:^|/)(\d{4})/(\d{2})/(\d{2})/[^/]+$", 2),
        F.regexp_extract(F.col(path_col), r"(?:^|/)(\d{4})/(\d{2})/(\d{2})/[^/]+$", 3),
    )
    from_path = F.when(folders != "", F.to_date(F.try_to_timestamp(ymd, F.lit("yyyy-MM-dd"))))
    return landings.select(
        "landing_id",
        path_col,
        F.coalesce(from_param, from_path, F.lit(fallback)).alias("run_date"),
        F.when(from_param.isNotNull(), F.lit("param"))
        .when(from_path.isNotNull(), F.lit("path"))
        .otherwise(F.lit("fallback"))
        .alias("source"),
    )


def raw_manifest(landings: DataFrame, raw: DataFrame, prefix: str = "taxi-landing/2024/",
                 file_col: str = "source_file") -> DataFrame:
    """Landed files under a prefix with landings, latest landing time and size, and records.

    Raises when no landed file lies under the prefix. Records are counted per
    file with a partial aggregate before joining the (small) per-file manifest.
    """
    under = landings.where(F.col("object_path").startswith(prefix))
    if under.isEmpty():
        raise FileNotFoundError(f"no landed file under prefix {prefix!r}")
    latest = F.struct(F.col("landed_at"), F.col("landing_id"))
    per_path = under.groupBy("object_path").agg(
        F.max_by("file_name", latest).alias("file_name"),
        F.count(F.lit(1)).alias("landings"),
        F.max("landed_at").alias("last_landed_at"),
        F.max_by("size_bytes", latest).alias("size_bytes"),
    )
    records = raw.groupBy(F.col(file_col).alias("file_name")).agg(F.count(F.lit(1)).alias("records"))
    out = per_path.join(records, "file_name", "left")
    return out.select(
        "object_path", "file_name", "landings", "last_landed_at", "size_bytes",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
    )


# Days after the end of the covered month past which a first landing counts as late.
LATE_AFTER_DAYS = 7

_DAY_MICROS = 86_400_000_000.0


def _days_between(start: Column, end: Column) -> Column:
    """Signed days from ``start`` to ``end``, to the microsecond."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(_DAY_MICROS)


def landing_lag(landings: DataFrame, raw: DataFrame, late_after_days: float = LATE_AFTER_DAYS,
                file_col: str = "source_file", pickup_col: str = "tpep_pickup_datetime") -> DataFrame:
    """How long after the end of the month it covers each delivered file landed.

    One row per landed file name. The covered month is the one its name gives
    (NULL when the name gives none, as for late exports); lags are measured from
    the first instant after that month to the first and to the latest landing,
    and a file is late when its first landing comes more than ``late_after_days``
    after the month ended. ``landings`` counts re-landings too. From the raw rows
    of the file come its record count and latest pickup, and the days from that
    pickup to the first landing, which needs no month in the name.

    Landings and raw rows are both reduced to one row per file by partial
    aggregates before the two are joined.
    """
    per_file = landings.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("landings"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    per_file = per_file.withColumn("covered_month", named_month(F.col("file_name")))
    month_end = F.add_months(F.col("covered_month"), 1).cast("timestamp_ntz")
    records = raw.groupBy(F.col(file_col).alias("_f")).agg(
        F.count(F.lit(1)).alias("records"),
        F.max(pickup_col).alias("last_pickup"),
    )
    joined = per_file.join(records, per_file["file_name"].eqNullSafe(records["_f"]), "left")
    first_lag = _days_between(month_end, F.col("first_landed_at"))
    return joined.select(
        "file_name",
        "covered_month",
        F.col("landings").cast("bigint").alias("landings"),
        "first_landed_at",
        "last_landed_at",
        first_lag.alias("first_lag_days"),
        _days_between(month_end, F.col("last_landed_at")).alias("last_lag_days"),
        (first_lag > F.lit(float(late_after_days))).alias("late"),
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        "last_pickup",
        _days_between(F.col("last_pickup"), F.col("first_landed_at")).alias("pickup_to_landing_days"),
    )
