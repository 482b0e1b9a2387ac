"""Post-load gate: enough rows, no critical NULLs, business rules, loaded summaries.

Checks are scoped to the stored ``pickup_date`` of the requested dates. One
aggregate runs over the trips table for all trip checks, one over each summary
table; every check is reported even after another fails.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.config import QualityRules, parse_date
from tripflow.functions.dates import date_spine
from tripflow.quality.rules import FAIL, Check, ValidationError, constant_check, evaluate_checks, null_count, nulls, verdict, violations

DEFAULT = QualityRules()
TRIPS, ZONE_HOUR, DAILY = "served_trips", "served_zone_hour", "served_daily"
CRITICAL_COLUMNS = ["pickup_date", "passenger_count", "trip_distance", "fare_amount", "pu_location_id", "do_location_id"]
REPORT_COLUMNS = ["check", "run_date", "observed", "status", "threshold"]


def _in_dates(column: str, start, end):
    return F.col(column).between(F.lit(parse_date(start)), F.lit(parse_date(end)))


def row_count_checks(rules: QualityRules = DEFAULT) -> list[Check]:
    return [Check("row_count", F.count(F.lit(1)), rules.min_rows, "min", table=TRIPS)]


def critical_null_checks() -> list[Check]:
    # NULL pickup dates can never fall in a date scope; they are counted over
    # the whole table separately (see ``critical_null_report``).
    return [Check(f"null_{c}", nulls(c), table=TRIPS) for c in CRITICAL_COLUMNS if c != "pickup_date"]


def business_rule_checks(rules: QualityRules = DEFAULT) -> list[Check]:
    pc = F.col("passenger_count")
    return [
        Check("distance_negative", violations(F.col("trip_distance") < 0), table=TRIPS),
        Check("fare_negative", violations(F.col("fare_amount") < 0), table=TRIPS),
        Check("passengers_out_of_range",
              violations((pc < rules.min_passengers) | (pc > rules.max_passengers)), table=TRIPS),
    ]


def _trip_report(spark: SparkSession, trips: DataFrame, checks: list[Check], start, end,
                 with_null_date: bool) -> DataFrame:
    spine = date_spine(spark, start, end)
    scoped = trips.where(_in_dates("pickup_date", start, end))
    out = evaluate_checks(scoped, F.col("pickup_date"), checks, spine)
    if with_null_date:
        out = constant_check(spine, "null_pickup_date", null_count(trips, "pickup_date"), table=TRIPS).unionByName(out)
    return out


def check_row_count(spark, trips, run_date, end_date=None, rules: QualityRules = DEFAULT) -> DataFrame:
    """Stored trips of the date against the minimum row count."""
    return _trip_report(spark, trips, row_count_checks(rules), run_date, end_date or run_date, False)


def check_critical_nulls(spark, trips, run_date, end_date=None) -> DataFrame:
    """NULLs in the six critical trip columns; NULL pickup dates over the whole table."""
    return _trip_report(spark, trips, critical_null_checks(), run_date, end_date or run_date, True)


def check_business_rules(spark, trips, run_date, end_date=None, rules: QualityRules = DEFAULT) -> DataFrame:
    """Negative distances, negative fares and passenger counts outside the bounds."""
    return _trip_report(spark, trips, business_rule_checks(rules), run_date, end_date or run_date, False)


def _loaded(spark, table: DataFrame, name: str, label: str, start, end) -> DataFrame:
    spine = date_spine(spark, start, end)
    scoped = table.where(_in_dates("pickup_date", start, end))
    return evaluate_checks(scoped, F.col("pickup_date"), [Check(name, F.count(F.lit(1)), 1, "min", table=label)], spine)


def check_zone_hour_loaded(spark, zone_hour, run_date, end_date=None) -> DataFrame:
    """The zone-hour table has rows for the date."""
    return _loaded(spark, zone_hour, "zone_hour_loaded", ZONE_HOUR, run_date, end_date or run_date)


def check_daily_loaded(spark, daily, run_date, end_date=None) -> DataFrame:
    """The daily table has a row for the date."""
    return _loaded(spark, daily, "daily_loaded", DAILY, run_date, end_date or run_date)


def gate_report(spark: SparkSession, trips: DataFrame, zone_hour: DataFrame, daily: DataFrame,
                start, end=None, rules: QualityRules = DEFAULT) -> DataFrame:
    """Every gate check for each date from start to end, plus an 'all' verdict row.

    Columns: check, run_date, observed, status, threshold, table_name.
    """
    end = end or start
    trip_checks = row_count_checks(rules) + critical_null_checks() + business_rule_checks(rules)
    parts = [
        _trip_report(spark, trips, trip_checks, start, end, True),
        check_zone_hour_loaded(spark, zone_hour, start, end),
        check_daily_loaded(spark, daily, start, end),
    ]
    report = reduce(DataFrame.unionByName, parts)
    return report.unionByName(verdict(report)).select(*REPORT_COLUMNS, "table_name")


def validate_run(spark: SparkSession, trips: DataFrame, zone_hour: DataFrame, daily: DataFrame, run_date,
                 rules: QualityRules = DEFAULT, raise_on_fail: bool = False) -> DataFrame:
    """Gate for one run date. With ``raise_on_fail`` a FAIL verdict raises ValidationError."""
    report = gate_report(spark, trips, zone_hour, daily, run_date, run_date, rules)
    if raise_on_fail:
        failed = report.where((F.col("check") == "all") & (F.col("status") == FAIL)).count()
        if failed:
            raise ValidationError(f"post-load gate failed for {parse_date(run_date)}")
    return report
