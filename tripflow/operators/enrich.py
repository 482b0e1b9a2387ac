"""Enrichment of cleaned trips, the speed rule, projections and run stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.config import AIRPORT_ZONES, CleaningRules, parse_date, parse_timestamp
from tripflow.functions import trip_metrics as M
from tripflow.schema import FACT_COLUMNS, SERVING_TRIP_COLUMNS

DEFAULT_RULES = CleaningRules()


def add_metrics(df: DataFrame, airport_zones=AIRPORT_ZONES) -> DataFrame:
    """Add the 11 derived columns of the trip fact to canonical trips."""
    with_minutes = df.withColumn("trip_duration_minutes", M.trip_duration_minutes())
    return with_minutes.withColumns(
        {
            "speed_mph": M.trip_speed_mph(),
            "fare_per_mile": M.fare_per_mile(),
            "fare_per_minute": M.fare_per_minute(),
            "tip_pct": M.tip_pct(),
            "is_airport_trip": M.airport_flag(zones=airport_zones),
            **M.calendar_parts(),
        }
    )


def speed_ok(rules: CleaningRules = DEFAULT_RULES):
    """True when speed is unknown or at most the limit; NaN fails."""
    s = F.col("speed_mph")
    return s.isNull() | (s <= F.lit(rules.max_speed_mph))


def filter_speed(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Keep trips whose speed is NULL or at most the limit."""
    return df.where(speed_ok(rules))


def enrich_trips(cleaned: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Derive duration, speed, fare and tip ratios, airport flag and calendar parts,
    then drop trips faster than the speed limit. Output: the 30 fact columns."""
    extra = [c for c in cleaned.columns if c not in FACT_COLUMNS]
    out = filter_speed(add_metrics(cleaned), rules)
    return out.select(*[c for c in FACT_COLUMNS if c in out.columns], *extra)


def with_fact_columns(trips: DataFrame) -> DataFrame:
    """All fact columns of trips of the fact that were stored or moved without the derived ones."""
    extra = [c for c in trips.columns if c not in FACT_COLUMNS]
    return add_metrics(trips).select(*FACT_COLUMNS, *extra)


def serving_projection(fact: DataFrame) -> DataFrame:
    """The 18 columns the serving trips table holds; repeats are kept."""
    return fact.select(*SERVING_TRIP_COLUMNS)


def stamp_run_date(df: DataFrame, run_date=None, column: str = "metric_date") -> DataFrame:
    """Set ``column`` to the run date on every row (today in UTC when not given).

    The value is validated on the driver, so a malformed date fails before any
    Spark work is planned.
    """
    day = parse_date(run_date)
    return df.withColumn(column, F.lit(day))


def stamp_processing(df: DataFrame, processing_date=None, processed_at=None) -> DataFrame:
    """Add the processing date and zone-less processing time of the run."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    day = parse_date(processing_date) if processing_date is not None else now.date()
    at = parse_timestamp(processed_at) if processed_at is not None else now
    return df.withColumns(
        {"processing_date": F.lit(day), "processed_at": F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")}
    )
