"""The data-quality suite over loaded tables.

Trip rules are scoped to pickups inside the run date's day (a half-open range
on ``pickup_datetime`` that reaches the Parquet scan) and run as one aggregate;
the duplicate rule needs a grouped count of its own, the summary rules one
aggregate per summary table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.config import QualityRules, parse_date
from tripflow.functions.dates import date_spine, day_scope
from tripflow.quality.rules import Check, constant_check, evaluate_checks, null_count, nulls, violations

DEFAULT = QualityRules()
DUPLICATE_KEYS = ["pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id", "fare_amount"]
REQUIRED_COLUMNS = ["pickup_datetime", "dropoff_datetime", "fare_amount", "total_amount", "pu_location_id", "do_location_id"]
SUITE_COLUMNS = ["check", "run_date", "observed", "status"]


def trip_row_rules(rules: QualityRules = DEFAULT) -> list[tuple[str, Column]]:
    """Row-level rules: (name, predicate that is true when a row breaks the rule)."""
    pc, pu, do = F.col("passenger_count"), F.col("pu_location_id"), F.col("do_location_id")

    def outside(c):
        return F.coalesce((c < rules.min_zone) | (c > rules.max_zone), F.lit(False))

    return [
        ("dq_time_order", F.col("dropoff_datetime") <= F.col("pickup_datetime")),
        ("dq_fare", F.col("fare_amount") < 0),
        ("dq_passengers", (pc < rules.min_passengers) | (pc > rules.max_passengers)),
        ("dq_distance", F.col("trip_distance") < 0),
        ("dq_total_covers_fare", F.col("total_amount") < F.col("fare_amount")),
        ("dq_zone_range", outside(pu) | outside(do)),
        ("dq_duration", F.col("trip_duration_minutes") <= 0),
        ("dq_speed", F.col("speed_mph") > rules.max_speed_mph),
        ("dq_tip_pct", F.col("tip_pct") < 0),
        ("dq_payment_type", ~F.col("payment_type").isin(list(rules.payment_types))),
        ("dq_vendor", ~F.col("vendor_id").isin(list(rules.vendors))),
    ]


SUITE_ROW_RULES = [
    "dq_time_order", "dq_fare", "dq_passengers", "dq_distance", "dq_total_covers_fare",
    "dq_zone_range", "dq_duration", "dq_speed", "dq_tip_pct",
]


def _scoped_trips(trips: DataFrame, start, end) -> DataFrame:
    return trips.where(day_scope("pickup_datetime", start, end))


def _evaluate_trips(spark, trips, checks, start, end) -> DataFrame:
    spine = date_spine(spark, start, end)
    return evaluate_checks(_scoped_trips(trips, start, end), F.to_date("pickup_datetime"), checks, spine)


def row_rule_report(spark: SparkSession, trips: DataFrame, names, start, end=None,
                    rules: QualityRules = DEFAULT) -> DataFrame:
    """Violation counts of the named row rules for each date, in one aggregate."""
    end = end or start
    by_name = dict(trip_row_rules(rules))
    checks = [Check(n, violations(by_name[n])) for n in names]
    return _evaluate_trips(spark, trips, checks, start, end).select(*SUITE_COLUMNS)


def duplicate_report(spark: SparkSession, trips: DataFrame, start, end=None) -> DataFrame:
    """Groups of scoped trips sharing pickup, dropoff, both zones and fare, counted per date.

    The grouped count is partial-aggregated, so many copies of one trip are
    combined map-side before the shuffle.
    """
    end = end or start
    spine = date_spine(spark, start, end)
    groups = (
        _scoped_trips(trips, start, end)
        .groupBy(F.to_date("pickup_datetime").alias("_day"), *DUPLICATE_KEYS)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    checks = [Check("dq_duplicate_trips", F.count_if(F.col("_n") > 1))]
    return evaluate_checks(groups, F.col("_day"), checks, spine).select(*SUITE_COLUMNS)


def required_columns_report(spark: SparkSession, trips: DataFrame, start, end=None) -> DataFrame:
    """NULLs in the required trip columns; NULL pickup times over the whole table."""
    end = end or start
    spine = date_spine(spark, start, end)
    checks = [Check(f"dq_required_columns.{c}", nulls(c)) for c in REQUIRED_COLUMNS if c != "pickup_datetime"]
    scoped = evaluate_checks(_scoped_trips(trips, start, end), F.to_date("pickup_datetime"), checks, spine)
    whole = constant_check(spine, "dq_required_columns.pickup_datetime", null_count(trips, "pickup_datetime"))
    return whole.unionByName(scoped).select(*SUITE_COLUMNS)


def zone_hour_report(spark: SparkSession, zone_hour: DataFrame, start, end=None,
                     rules: QualityRules = DEFAULT, names=("dq_group_counts", "dq_hour_coverage")) -> DataFrame:
    """Zone-hour rows counting no trips, and distinct hours covered, per date."""
    end = end or start
    spine = date_spine(spark, start, end)
    scoped = zone_hour.where(F.col("pickup_date").between(F.lit(parse_date(start)), F.lit(parse_date(end))))
    all_checks = {
        "dq_group_counts": Check("dq_group_counts", violations(F.col("trip_count") <= 0)),
        "dq_hour_coverage": Check("dq_hour_coverage", F.count_distinct("pickup_hour"), rules.min_hours, "min"),
    }
    return evaluate_checks(scoped, F.col("pickup_date"), [all_checks[n] for n in names], spine).select(*SUITE_COLUMNS)


def daily_revenue_report(spark: SparkSession, daily: DataFrame, start, end=None) -> DataFrame:
    """Daily rows stamped with the date (as text) with revenue NULL or not positive.

    Every stamped row is tested; a date with no stamped row is SKIP.
    """
    end = end or start
    spine = date_spine(spark, start, end)
    s, e = parse_date(start).isoformat(), parse_date(end).isoformat()
    # Serving tables keep the stamp as YYYY-MM-DD text, lake tables as a date.
    stamp = F.col("metric_date")
    if dict(daily.dtypes).get("metric_date") != "string":
        stamp = F.date_format(stamp, "yyyy-MM-dd")
    scoped = daily.where(stamp.between(F.lit(s), F.lit(e)))
    rev = F.col("total_revenue")
    check = Check("dq_daily_revenue", violations(rev.isNull() | (rev <= 0)), selected=F.count(F.lit(1)))
    out = evaluate_checks(scoped, stamp, [check], spine, spine_key=F.date_format("run_date", "yyyy-MM-dd"))
    return out.select(*SUITE_COLUMNS)


def quality_report(spark: SparkSession, trips: DataFrame, zone_hour: DataFrame, daily: DataFrame,
                   start, end=None, rules: QualityRules = DEFAULT) -> DataFrame:
    """All fourteen suite rules for each date from start to end; every rule is reported."""
    end = end or start
    spine = date_spine(spark, start, end)
    by_name = dict(trip_row_rules(rules))
    # Required-column and row rules share one scoped scan and one aggregate.
    checks = [Check(f"dq_required_columns.{c}", nulls(c)) for c in REQUIRED_COLUMNS if c != "pickup_datetime"]
    checks += [Check(n, violations(by_name[n])) for n in SUITE_ROW_RULES]
    row_rules = evaluate_checks(_scoped_trips(trips, start, end), F.to_date("pickup_datetime"), checks, spine)
    whole = constant_check(spine, "dq_required_columns.pickup_datetime", null_count(trips, "pickup_datetime"))
    parts = [
        duplicate_report(spark, trips, start, end),
        whole.select(*SUITE_COLUMNS),
        row_rules.select(*SUITE_COLUMNS),
        zone_hour_report(spark, zone_hour, start, end, rules),
        daily_revenue_report(spark, daily, start, end),
    ]
    return reduce(DataFrame.unionByName, parts)


def derived_ranges_report(spark: SparkSession, trips: DataFrame, start, end=None) -> DataFrame:
    """Advisory: hour outside 0-23, non-positive speed or fare per mile (NULLs not counted)."""
    end = end or start
    h = F.col("pickup_hour")
    checks = [
        Check("hour_range", violations((h < 0) | (h > 23))),
        Check("speed_positive", violations(F.col("speed_mph") <= 0)),
        Check("fare_per_mile_positive", violations(F.col("fare_per_mile") <= 0)),
    ]
    return _evaluate_trips(spark, trips, checks, start, end).select(*SUITE_COLUMNS)


def rule_violation_rows(trips: DataFrame, run_date, rules: QualityRules = DEFAULT) -> DataFrame:
    """Scoped trips breaking at least one row rule, with the names of the rules broken."""
    flags = [F.when(F.coalesce(p, F.lit(False)), F.lit(n)) for n, p in trip_row_rules(rules)]
    out = _scoped_trips(trips, run_date, run_date).withColumn("violations", F.array_compact(F.array(*flags)))
    return out.where(F.size("violations") > 0)
