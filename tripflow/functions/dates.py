"""Date scoping, date ranges and dates read from file names and paths."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.config import parse_date


def day_scope(column: str | Column, day, last_day=None) -> Column:
    """Half-open range test: ``day 00:00 <= column < (last_day + 1) 00:00``.

    A range test on the raw timestamp, unlike ``to_date(column) = day``, is pushed
    down to the Parquet scan and can skip row groups by their statistics.
    """
    c = F.col(column) if isinstance(column, str) else column
    start = parse_date(day)
    end = parse_date(last_day) if last_day is not None else start
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    return (c >= F.lit(lo.isoformat(sep=" ")).cast("timestamp_ntz")) & (
        c < F.lit(hi.isoformat(sep=" ")).cast("timestamp_ntz")
    )


def date_spine(spark: SparkSession, start, end, name: str = "run_date") -> DataFrame:
    """One row per calendar date from start to end inclusive (small, bounded by the range)."""
    s, e = parse_date(start), parse_date(end)
    if e < s:
        raise ValueError(f"end date {e} is before start date {s}")
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(s), F.lit(e), F.expr("INTERVAL 1 DAY"))).alias(name)
    )


def month_of_file(file_name: str | Column, default_year: str = "2024", default_month: str = "01"):
    """Landing year, month and fallback flag read from a delivered file's name.

    The stem (name without ``.parquet``) is split on ``_``; when there are at least
    three tokens and the third splits on ``-`` into exactly two parts, those are the
    year and month. Otherwise the default year and month apply and the fallback flag
    is set.
    """
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    stem = F.regexp_replace(c, r"\.parquet$", "")
    tokens = F.split(stem, "_")
    third = F.when(F.size(tokens) >= 3, F.get(tokens, 2))
    parts = F.split(third, "-")
    ok = third.isNotNull() & (F.size(parts) == 2)
    year = F.when(ok, F.get(parts, 0)).otherwise(F.lit(default_year))
    month = F.when(ok, F.get(parts, 1)).otherwise(F.lit(default_month))
    return year, month, ~ok


def named_month(file_name: str | Column) -> Column:
    """First day of the month a file's name gives, or NULL when it gives none.

    Year and month are read as whole numbers, so ``2024-2`` and ``2024-02`` both
    name February; a month outside 1 to 12 or a year outside 1 to 9999 gives NULL.
    """
    year, month, fallback = month_of_file(file_name)
    y, m = year.try_cast("int"), month.try_cast("int")
    ok = ~fallback & y.between(1, 9999) & m.between(1, 12)
    return F.when(ok, F.make_date(y, m, F.lit(1)))


def month_range_of_file(file_name: str | Column) -> tuple[Column, Column]:
    """First instant of the month named by the file, and of the month after it.

    Files whose name gives no valid month are taken to cover January 2024.
    """
    start = F.coalesce(named_month(file_name), F.lit(dt.date(2024, 1, 1)))
    return start.cast("timestamp_ntz"), F.add_months(start, 1).cast("timestamp_ntz")
