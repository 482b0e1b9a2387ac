"""Quarantine of raw trip rows that cleaning or the speed rule removes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.config import CleaningRules
from tripflow.operators.cleaning import cleaning_predicates, rejection_reason, to_canonical
from tripflow.operators.enrich import add_metrics, speed_ok
from tripflow.schema import CANONICAL_COLUMNS

DEFAULT_RULES = CleaningRules()


def _too_fast(rules: CleaningRules) -> Column:
    """True when a canonical row, once enriched, breaks the speed rule."""
    return ~speed_ok(rules)


def _with_speed(df: DataFrame) -> DataFrame:
    """Add the enriched speed of each canonical row (other derived columns are pruned)."""
    return add_metrics(df).drop("fare_per_mile", "fare_per_minute", "tip_pct", "is_airport_trip", "pickup_hour",
                                "pickup_date", "pickup_year", "pickup_month", "pickup_day")


def _numbered(canonical: DataFrame, rules: CleaningRules, file: Column) -> DataFrame:
    """Canonical rows with their row rule's reason, speed and ``_first``, true for one of identical rows.

    It is the one whose ``file`` comes first. Few rows have copies, so counting them where they
    are read would only hold all rows of a large file in memory. They are sorted after one shuffle
    instead, in tasks whose size adaptive execution bounds, and copies pass through as a stream.
    """
    # The pickup time leads, since it tells most rows apart.
    copies = Window.partitionBy("pickup_datetime", *[c for c in CANONICAL_COLUMNS if c != "pickup_datetime"])
    numbered = canonical.withColumn("_first", F.row_number().over(copies.orderBy(file)) == 1)
    return _with_speed(numbered.withColumn("reason", rejection_reason(rules)))


def _rejection(rules: CleaningRules) -> Column:
    """Why a numbered row is rejected; NULL if it is kept."""
    too_fast = F.when(_too_fast(rules), F.lit("speed"))
    return F.coalesce("reason", F.when(~F.col("_first"), F.lit("duplicate")), too_fast)


def rejected_trips(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Every raw row removed by cleaning or the speed rule, with its reason.

    A row failing a row rule gets the first failing rule's name. Of the rows
    passing all rules, each group of identical canonical rows keeps one copy and
    the other copies are rejected as 'duplicate'; kept copies faster than the
    limit are rejected as 'speed'. The raw rows are read once and shuffled once.
    """
    numbered = _numbered(to_canonical(raw).select(*CANONICAL_COLUMNS), rules, F.lit(None))
    return numbered.select(*CANONICAL_COLUMNS, _rejection(rules).alias("reason")).where("reason is not null")


def _numbered_by_file(raw: DataFrame, rules: CleaningRules, file_col: str) -> DataFrame:
    """Numbered rows with their ``_file``. Cleaning keeps the copy from the first file in name order."""
    canonical = to_canonical(raw).select(*CANONICAL_COLUMNS, F.col(file_col).alias("_file"))
    return _numbered(canonical, rules, F.col("_file").asc_nulls_first())


def rejected_with_file(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES, file_col: str = "source_file") -> DataFrame:
    """The rows of ``rejected_trips``, each with the delivered file that this copy came from.

    Of copies in several files, cleaning keeps one from the first file in name order; all
    others are duplicates of their own files. A file's rows minus its rejected rows are the
    trips that it contributes.
    """
    numbered = _numbered_by_file(raw, rules, file_col)
    rejected = numbered.select(*CANONICAL_COLUMNS, F.col("_file").alias(file_col), _rejection(rules).alias("reason"))
    return rejected.where("reason is not null")


def rejections_by_file(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES,
                       file_col: str = "source_file") -> DataFrame:
    """Rejected raw rows per delivered file and reason, with the file's raw rows.

    Reasons are assigned as in ``rejected_trips``. When copies of one trip come
    from several files, the copy kept by cleaning is the one from the first file
    in name order, so every other copy counts as a 'duplicate' of the file it came
    from, and a kept copy faster than the limit counts as 'speed' for that first
    file. Summed over files, the counts per reason equal those of
    ``rejected_trips``. Only reasons with at least one rejected row are listed.

    The raw rows are read once. A partial aggregate sums them per file, one column
    per reason, and the columns are unpivoted into rows.
    """
    numbered = _numbered_by_file(raw, rules, file_col).withColumn("reason", _rejection(rules))
    reasons = [*[name for name, _ in cleaning_predicates(rules)], "duplicate", "speed"]
    per_file = numbered.groupBy("_file").agg(
        F.count("*").alias("file_rows"), *[F.count_if(F.col("reason") == name).alias(name) for name in reasons]
    )
    long = per_file.unpivot(["_file", "file_rows"], reasons, "reason", "rejected_rows")
    return long.where(F.col("rejected_rows") > 0).select(
        F.col("_file").alias(file_col),
        "reason",
        F.col("rejected_rows").cast("bigint").alias("rejected_rows"),
        F.col("file_rows").cast("bigint").alias("file_rows"),
        (F.col("rejected_rows") * F.lit(100.0) / F.col("file_rows")).alias("pct_of_file"),
    )
