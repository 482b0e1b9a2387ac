"""Jobs over the loaded serving tables: summaries, extents, outliers, checks, suite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.config import QualityRules, parse_date
from tripflow.functions.dates import day_scope
from tripflow.operators import summaries as S
from tripflow.operators.enrich import filter_speed as _filter_speed, stamp_run_date as _stamp_run_date
from tripflow.operators.outliers import fare_outlier_fences_approx as _approx_fences, flag_outliers as _flag_outliers
from tripflow.quality import gate as G
from tripflow.quality import suite as Q
from tripflow.quality.tables import check_strict_positive as _strict, dq_reconcile_totals as _reconcile, dq_tables_present as _present
from tripflow.quality.tables import served_duplicate_rows as _duplicate_rows, zone_hour_drift as _drift
from tripflow.quality.tables import stale_summaries as _stale, summary_agreement as _agreement
from tripflow.sources.raw import read_table

TRIPS, ZONE_HOUR, DAILY = "served_trips", "served_zone_hour", "served_daily"
CHECK_DAY = "2024-01-15"


def _t(spark, data_dir, name=TRIPS) -> DataFrame:
    return read_table(spark, data_dir, name)


def zone_hour_summary(spark: SparkSession, data_dir: str, run_date="2024-04-10") -> DataFrame:
    return S.zone_hour_summary(_t(spark, data_dir), run_date)


def daily_summary(spark: SparkSession, data_dir: str, run_date="2024-04-10") -> DataFrame:
    return S.daily_summary(_t(spark, data_dir), run_date)


def unique_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.unique_destinations(_t(spark, data_dir))


def active_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.active_pickup_zones(_t(spark, data_dir))


def airport_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.airport_trip_counts(_t(spark, data_dir))


def table_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.table_extent(_t(spark, data_dir))


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.load_history(_t(spark, data_dir))


def load_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load of the serving trips table, how long after their pickup month its rows came."""
    return S.load_lag(_t(spark, data_dir))


def filter_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _filter_speed(_t(spark, data_dir))


def scope_to_date(spark: SparkSession, data_dir: str, run_date=CHECK_DAY) -> DataFrame:
    """Stored trips picked up within one calendar day (by pickup time)."""
    return _t(spark, data_dir).where(day_scope("pickup_datetime", run_date))


def read_serving(spark: SparkSession, data_dir: str, run_date=CHECK_DAY) -> DataFrame:
    """One date of the serving trips table, by its stored pickup date."""
    return _t(spark, data_dir).where(F.col("pickup_date") == F.lit(parse_date(run_date)))


def stamp_run_date(spark: SparkSession, data_dir: str, run_date="2024-04-10") -> DataFrame:
    return _stamp_run_date(_t(spark, data_dir, DAILY), run_date)


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flag_outliers(_t(spark, data_dir))


def fare_outlier_fences_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return _approx_fences(_t(spark, data_dir))


def check_strict_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    return _strict(_t(spark, data_dir))


def dq_reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reconcile(_t(spark, data_dir), _t(spark, data_dir, DAILY))


def dq_tables_present(spark: SparkSession, data_dir: str) -> DataFrame:
    base = data_dir.rstrip("/")
    return _present(spark, {n: f"{base}/{n}.parquet" for n in (TRIPS, ZONE_HOUR, DAILY)})


def served_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the serving trips table stored more than once, per pickup date."""
    return _duplicate_rows(_t(spark, data_dir))


def zone_hour_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone-hour groups whose stored trip count disagrees with the stored trips, per date."""
    return _drift(_t(spark, data_dir), _t(spark, data_dir, ZONE_HOUR))


def stale_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup date, serving trips loaded after the latest zone-hour and daily runs of that date."""
    return _stale(_t(spark, data_dir), _t(spark, data_dir, ZONE_HOUR), _t(spark, data_dir, DAILY))


def summary_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup date, the serving daily total against the sum of its latest zone-hour counts."""
    return _agreement(_t(spark, data_dir, ZONE_HOUR), _t(spark, data_dir, DAILY))


# Gate checks (scoped by the stored pickup date).

_GATE_COLS = ["check", "run_date", "observed", "status", "threshold"]


def check_row_count(spark: SparkSession, data_dir: str, run_date=CHECK_DAY, min_rows: int = 1000) -> DataFrame:
    rules = QualityRules(min_rows=min_rows)
    return G.check_row_count(spark, _t(spark, data_dir), run_date, rules=rules).select(*_GATE_COLS)


def check_critical_nulls(spark: SparkSession, data_dir: str, run_date=CHECK_DAY) -> DataFrame:
    return G.check_critical_nulls(spark, _t(spark, data_dir), run_date).select(*_GATE_COLS)


def check_business_rules(spark: SparkSession, data_dir: str, run_date=CHECK_DAY) -> DataFrame:
    return G.check_business_rules(spark, _t(spark, data_dir), run_date).select(*_GATE_COLS)


def check_zone_hour_loaded(spark: SparkSession, data_dir: str, run_date=CHECK_DAY) -> DataFrame:
    return G.check_zone_hour_loaded(spark, _t(spark, data_dir, ZONE_HOUR), run_date).select(*_GATE_COLS)


def check_daily_loaded(spark: SparkSession, data_dir: str, run_date=CHECK_DAY) -> DataFrame:
    return G.check_daily_loaded(spark, _t(spark, data_dir, DAILY), run_date).select(*_GATE_COLS)


def validate_run(spark: SparkSession, data_dir: str, run_date=CHECK_DAY) -> DataFrame:
    return G.validate_run(spark, _t(spark, data_dir), _t(spark, data_dir, ZONE_HOUR), _t(spark, data_dir, DAILY), run_date)


def validate_all_dates(spark: SparkSession, data_dir: str, start_date="2023-12-01", end_date="2024-01-31") -> DataFrame:
    return G.gate_report(spark, _t(spark, data_dir), _t(spark, data_dir, ZONE_HOUR), _t(spark, data_dir, DAILY),
                         start_date, end_date)


# Quality suite (trip rules scoped by pickup time).

def _rule(name):
    def job(spark: SparkSession, data_dir: str, run_date=CHECK_DAY) -> DataFrame:
        return Q.row_rule_report(spark, _t(spark, data_dir), [name], run_date)
    job.__name__ = name
    job.__doc__ = f"Quality rule {name} for one run date."
    return job


dq_time_order = _rule("dq_time_order")
dq_fare = _rule("dq_fare")
dq_passengers = _rule("dq_passengers")
dq_distance = _rule("dq_distance")
dq_total_covers_fare = _rule("dq_total_covers_fare")
dq_zone_range = _rule("dq_zone_range")
dq_duration = _rule("dq_duration")
dq_speed = _rule("dq_speed")
dq_tip_pct = _rule("dq_tip_pct")
dq_payment_type = _rule("dq_payment_type")
dq_vendor = _rule("dq_vendor")


def dq_duplicate_trips(spark: SparkSession, data_dir: str, run_date=CHECK_DAY) -> DataFrame:
    return Q.duplicate_report(spark, _t(spark, data_dir), run_date)


def dq_required_columns(spark: SparkSession, data_dir: str, run_date=CHECK_DAY) -> DataFrame:
    return Q.required_columns_report(spark, _t(spark, data_dir), run_date)


def dq_group_counts(spark: SparkSession, data_dir: str, run_date=CHECK_DAY) -> DataFrame:
    return Q.zone_hour_report(spark, _t(spark, data_dir, ZONE_HOUR), run_date, names=("dq_group_counts",))


def dq_hour_coverage(spark: SparkSession, data_dir: str, run_date=CHECK_DAY, min_hours: int = 12) -> DataFrame:
    rules = QualityRules(min_hours=min_hours)
    return Q.zone_hour_report(spark, _t(spark, data_dir, ZONE_HOUR), run_date, rules=rules, names=("dq_hour_coverage",))


def dq_daily_revenue(spark: SparkSession, data_dir: str, run_date=CHECK_DAY) -> DataFrame:
    return Q.daily_revenue_report(spark, _t(spark, data_dir, DAILY), run_date)


def dq_derived_ranges(spark: SparkSession, data_dir: str, run_date=CHECK_DAY) -> DataFrame:
    return Q.derived_ranges_report(spark, _t(spark, data_dir), run_date)


def quality_report(spark: SparkSession, data_dir: str, run_date=CHECK_DAY) -> DataFrame:
    return Q.quality_report(spark, _t(spark, data_dir), _t(spark, data_dir, ZONE_HOUR), _t(spark, data_dir, DAILY), run_date)


def quality_report_all_dates(spark: SparkSession, data_dir: str, start_date="2023-12-01",
                             end_date="2024-01-31") -> DataFrame:
    return Q.quality_report(spark, _t(spark, data_dir), _t(spark, data_dir, ZONE_HOUR), _t(spark, data_dir, DAILY),
                            start_date, end_date)


def rule_violation_rows(spark: SparkSession, data_dir: str, run_date=CHECK_DAY) -> DataFrame:
    return Q.rule_violation_rows(_t(spark, data_dir), run_date)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the same tables.

def _day_sql(day: str) -> str:
    return (f"pickup_datetime >= TIMESTAMP '{day}' "
            f"AND pickup_datetime < TIMESTAMP '{day}' + INTERVAL 1 DAY")


_MEASURES_SQL = """
  count(*) AS trip_count, CAST(sum(passenger_count) AS BIGINT) AS total_passengers,
  avg(trip_distance) AS avg_distance_miles, avg(trip_duration_minutes) AS avg_duration_minutes,
  avg(fare_amount) AS avg_fare, avg(tip_amount) AS avg_tip, avg(tip_pct) AS avg_tip_pct,
  sum(total_amount) AS total_revenue, avg(speed_mph) AS avg_speed_mph,
  CAST(count_if(coalesce(is_airport_trip, false)) AS BIGINT) AS airport_trips,
  count(DISTINCT do_location_id) AS unique_destinations
"""

ZONE_HOUR_SUMMARY_SQL = f"""
SELECT pickup_date, pu_location_id, pickup_hour, {_MEASURES_SQL}, DATE '2024-04-10' AS report_date
FROM served_trips GROUP BY pickup_date, pu_location_id, pickup_hour
"""
UNIQUE_DESTINATIONS_SQL = """
SELECT pickup_date, pu_location_id, pickup_hour, count(DISTINCT do_location_id) AS unique_destinations
FROM served_trips GROUP BY pickup_date, pu_location_id, pickup_hour
"""
AIRPORT_TRIP_COUNTS_SQL = """
SELECT pickup_date, CAST(count_if(coalesce(is_airport_trip, false)) AS BIGINT) AS airport_trips FROM served_trips GROUP BY pickup_date
"""
TABLE_EXTENT_SQL = """
SELECT count(*) AS total_trips, min(pickup_datetime) AS earliest_pickup, max(pickup_datetime) AS latest_pickup
FROM served_trips
"""
LOAD_HISTORY_SQL = """
SELECT processing_date, count(*) AS trip_rows FROM served_trips GROUP BY processing_date
ORDER BY processing_date DESC
"""
LOAD_LAG_SQL = """
SELECT processing_date, count(*) AS trip_rows, min(pickup_date) AS earliest_pickup_date,
       max(pickup_date) AS latest_pickup_date,
       max(date_diff('day', last_day(pickup_date), processing_date)) AS max_days_after_month_end,
       CAST(count_if(date_diff('day', last_day(pickup_date), processing_date) > 7) AS BIGINT) AS late_rows
FROM served_trips GROUP BY processing_date
"""
FILTER_SPEED_SQL = "SELECT * FROM served_trips WHERE speed_mph IS NULL OR speed_mph <= 200"
SCOPE_TO_DATE_SQL = f"SELECT * FROM served_trips WHERE {_day_sql('2024-01-15')}"
READ_SERVING_SQL = "SELECT * FROM served_trips WHERE pickup_date = DATE '2024-01-15'"
STAMP_RUN_DATE_SQL = "SELECT * REPLACE (DATE '2024-04-10' AS metric_date) FROM served_daily"

FLAG_OUTLIERS_SQL = """
WITH q AS (
  SELECT pu_location_id, quantile_cont(fare_amount, 0.25) AS q1, quantile_cont(fare_amount, 0.75) AS q3
  FROM served_trips WHERE pu_location_id IS NOT NULL AND fare_amount IS NOT NULL GROUP BY pu_location_id
), f AS (
  SELECT *, q1 - 1.5::DOUBLE * (q3 - q1) AS lower_fence, q3 + 1.5::DOUBLE * (q3 - q1) AS upper_fence FROM q
)
SELECT f.pu_location_id, f.q1, f.q3, f.lower_fence, f.upper_fence,
       CAST(count_if(t.fare_amount < f.lower_fence OR t.fare_amount > f.upper_fence) AS BIGINT) AS outliers
FROM f JOIN served_trips t ON t.pu_location_id = f.pu_location_id
GROUP BY f.pu_location_id, f.q1, f.q3, f.lower_fence, f.upper_fence
"""

CHECK_STRICT_POSITIVE_SQL = """
WITH c AS (SELECT count_if(trip_distance <= 0) AS d, count_if(fare_amount <= 0) AS f FROM served_trips)
SELECT 'distance_positive' AS "check", CAST(d AS BIGINT) AS observed, CASE WHEN d = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM c
UNION ALL
SELECT 'fare_positive', CAST(f AS BIGINT), CASE WHEN f = 0 THEN 'PASS' ELSE 'FAIL' END FROM c
"""

DQ_RECONCILE_TOTALS_SQL = """
WITH t AS (SELECT pickup_date, count(*) AS n FROM served_trips WHERE pickup_date IS NOT NULL GROUP BY 1),
m AS (SELECT pickup_date, max(metric_date) AS latest FROM served_daily WHERE pickup_date IS NOT NULL GROUP BY 1),
d AS (SELECT s.pickup_date, sum(s.total_trips) AS n FROM served_daily s JOIN m
        ON s.pickup_date = m.pickup_date AND s.metric_date = m.latest GROUP BY 1),
k AS (SELECT pickup_date FROM t UNION SELECT pickup_date FROM d)
SELECT k.pickup_date, CAST(coalesce(t.n, 0) AS BIGINT) AS trip_rows, CAST(coalesce(d.n, 0) AS BIGINT) AS daily_total,
       CASE WHEN coalesce(t.n, 0) = coalesce(d.n, 0) THEN 'PASS' ELSE 'FAIL' END AS status
FROM k LEFT JOIN t ON t.pickup_date = k.pickup_date LEFT JOIN d ON d.pickup_date = k.pickup_date
"""

DQ_TABLES_PRESENT_SQL = """
SELECT 'served_trips' AS table_name, true AS present, count(*) AS row_count,
       CASE WHEN count(*) > 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM served_trips
UNION ALL SELECT 'served_zone_hour', true, count(*), 'PASS' FROM served_zone_hour
UNION ALL SELECT 'served_daily', true, count(*), 'PASS' FROM served_daily
"""


def _spine_sql(start: str, end: str) -> str:
    return (f"SELECT CAST(range AS DATE) AS run_date FROM "
            f"range(DATE '{start}', DATE '{end}' + INTERVAL 1 DAY, INTERVAL 1 DAY)")


# (check, observed expression over the scoped trips, threshold, mode)
_GATE_TRIP_CHECKS = [
    ("row_count", "count(*)", 1000, "min"),
    ("null_passenger_count", "count_if(passenger_count IS NULL)", 0, "max"),
    ("null_trip_distance", "count_if(trip_distance IS NULL)", 0, "max"),
    ("null_fare_amount", "count_if(fare_amount IS NULL)", 0, "max"),
    ("null_pu_location_id", "count_if(pu_location_id IS NULL)", 0, "max"),
    ("null_do_location_id", "count_if(do_location_id IS NULL)", 0, "max"),
    ("distance_negative", "count_if(trip_distance < 0)", 0, "max"),
    ("fare_negative", "count_if(fare_amount < 0)", 0, "max"),
    ("passengers_out_of_range", "count_if(passenger_count < 1 OR passenger_count > 6)", 0, "max"),
]


def gate_sql(start: str, end: str, names=None, with_verdict: bool = True) -> str:
    """Reference SQL of the post-load gate for every date from start to end."""
    aggs = ", ".join(f"{e} AS {n}" for n, e, _, _ in _GATE_TRIP_CHECKS)
    rows = []
    for n, _, thr, mode in _GATE_TRIP_CHECKS:
        rows.append(f"SELECT s.run_date, '{n}' AS chk, coalesce(t.{n}, 0) AS observed, {thr} AS threshold, "
                    f"'{mode}' AS mode, 'served_trips' AS table_name FROM spine s LEFT JOIN t ON t.d = s.run_date")
    rows.append("SELECT s.run_date, 'null_pickup_date', nd.n, 0, 'max', 'served_trips' FROM spine s, nd")
    rows.append("SELECT s.run_date, 'zone_hour_loaded', coalesce(z.n, 0), 1, 'min', 'served_zone_hour' "
                "FROM spine s LEFT JOIN z ON z.d = s.run_date")
    rows.append("SELECT s.run_date, 'daily_loaded', coalesce(dl.n, 0), 1, 'min', 'served_daily' "
                "FROM spine s LEFT JOIN dl ON dl.d = s.run_date")
    scope = f"BETWEEN DATE '{start}' AND DATE '{end}'"
    keep = "" if names is None else "WHERE chk IN (" + ", ".join(f"'{n}'" for n in names) + ")"
    verdict = """
UNION ALL
SELECT 'all', run_date, CAST(count_if(status = 'FAIL') AS BIGINT), CASE WHEN count_if(status = 'FAIL') = 0
       THEN 'PASS' ELSE 'FAIL' END, 0, NULL FROM r GROUP BY run_date""" if with_verdict else ""
    return f"""
WITH spine AS ({_spine_sql(start, end)}),
t AS (SELECT pickup_date AS d, {aggs} FROM served_trips WHERE pickup_date {scope} GROUP BY pickup_date),
nd AS (SELECT count(*) AS n FROM served_trips WHERE pickup_date IS NULL),
z AS (SELECT pickup_date AS d, count(*) AS n FROM served_zone_hour WHERE pickup_date {scope} GROUP BY pickup_date),
dl AS (SELECT pickup_date AS d, count(*) AS n FROM served_daily WHERE pickup_date {scope} GROUP BY pickup_date),
u AS ({' UNION ALL '.join(rows)}),
r AS (
  SELECT chk AS "check", run_date, CAST(observed AS BIGINT) AS observed,
         CASE WHEN (mode = 'min' AND observed >= threshold) OR (mode = 'max' AND observed <= threshold)
              THEN 'PASS' ELSE 'FAIL' END AS status,
         CAST(threshold AS BIGINT) AS threshold, table_name
  FROM u {keep}
)
SELECT "check", run_date, observed, status, threshold, table_name FROM r{verdict}
"""


def _gate_subset(names) -> str:
    return f'SELECT "check", run_date, observed, status, threshold FROM ({gate_sql(CHECK_DAY, CHECK_DAY, names, False)}) g'


CHECK_ROW_COUNT_SQL = _gate_subset(["row_count"])
CHECK_CRITICAL_NULLS_SQL = _gate_subset(["null_pickup_date", "null_passenger_count", "null_trip_distance",
                                         "null_fare_amount", "null_pu_location_id", "null_do_location_id"])
CHECK_BUSINESS_RULES_SQL = _gate_subset(["distance_negative", "fare_negative", "passengers_out_of_range"])
CHECK_ZONE_HOUR_LOADED_SQL = _gate_subset(["zone_hour_loaded"])
CHECK_DAILY_LOADED_SQL = _gate_subset(["daily_loaded"])
VALIDATE_RUN_SQL = gate_sql(CHECK_DAY, CHECK_DAY)
VALIDATE_ALL_DATES_SQL = gate_sql("2023-12-01", "2024-01-31")

# (check, observed expression over the scoped trips)
_SUITE_TRIP_RULES = [
    ("dq_time_order", "count_if(dropoff_datetime <= pickup_datetime)"),
    ("dq_fare", "count_if(fare_amount < 0)"),
    ("dq_passengers", "count_if(passenger_count < 1 OR passenger_count > 6)"),
    ("dq_distance", "count_if(trip_distance < 0)"),
    ("dq_total_covers_fare", "count_if(total_amount < fare_amount)"),
    ("dq_zone_range", "count_if(coalesce(pu_location_id < 1 OR pu_location_id > 265, false) "
                      "OR coalesce(do_location_id < 1 OR do_location_id > 265, false))"),
    ("dq_duration", "count_if(trip_duration_minutes <= 0)"),
    ("dq_speed", "count_if(speed_mph > 200)"),
    ("dq_tip_pct", "count_if(tip_pct < 0)"),
    ("dq_payment_type", "count_if(payment_type NOT IN (1, 2, 3, 4, 5, 6))"),
    ("dq_vendor", "count_if(vendor_id NOT IN (1, 2))"),
    ("dq_required_columns.dropoff_datetime", "count_if(dropoff_datetime IS NULL)"),
    ("dq_required_columns.fare_amount", "count_if(fare_amount IS NULL)"),
    ("dq_required_columns.total_amount", "count_if(total_amount IS NULL)"),
    ("dq_required_columns.pu_location_id", "count_if(pu_location_id IS NULL)"),
    ("dq_required_columns.do_location_id", "count_if(do_location_id IS NULL)"),
    ("hour_range", "count_if(pickup_hour < 0 OR pickup_hour > 23)"),
    ("speed_positive", "count_if(speed_mph <= 0)"),
    ("fare_per_mile_positive", "count_if(fare_per_mile <= 0)"),
]

SUITE_CHECKS = [
    "dq_duplicate_trips", "dq_required_columns.pickup_datetime", "dq_required_columns.dropoff_datetime",
    "dq_required_columns.fare_amount", "dq_required_columns.total_amount", "dq_required_columns.pu_location_id",
    "dq_required_columns.do_location_id", "dq_time_order", "dq_fare", "dq_passengers", "dq_distance",
    "dq_total_covers_fare", "dq_zone_range", "dq_duration", "dq_speed", "dq_tip_pct", "dq_group_counts",
    "dq_hour_coverage", "dq_daily_revenue",
]


def suite_sql(start: str, end: str, names) -> str:
    """Reference SQL of quality rules for every date from start to end."""
    col = {n: f"c{i}" for i, (n, _) in enumerate(_SUITE_TRIP_RULES)}
    aggs = ", ".join(f"{e} AS {col[n]}" for n, e in _SUITE_TRIP_RULES)
    rows = [f"SELECT s.run_date, '{n}' AS chk, coalesce(t.{col[n]}, 0) AS observed, 'max' AS mode, 0 AS thr, "
            f"1 AS sel FROM spine s LEFT JOIN t ON t.d = s.run_date" for n, _ in _SUITE_TRIP_RULES]
    rows.append("SELECT s.run_date, 'dq_duplicate_trips', coalesce(dup.n, 0), 'max', 0, 1 "
                "FROM spine s LEFT JOIN dup ON dup.d = s.run_date")
    rows.append("SELECT s.run_date, 'dq_required_columns.pickup_datetime', np.n, 'max', 0, 1 FROM spine s, np")
    rows.append("SELECT s.run_date, 'dq_group_counts', coalesce(z.g, 0), 'max', 0, 1 "
                "FROM spine s LEFT JOIN z ON z.d = s.run_date")
    rows.append("SELECT s.run_date, 'dq_hour_coverage', coalesce(z.h, 0), 'min', 12, 1 "
                "FROM spine s LEFT JOIN z ON z.d = s.run_date")
    rows.append("SELECT s.run_date, 'dq_daily_revenue', coalesce(dr.bad, 0), 'max', 0, coalesce(dr.sel, 0) "
                "FROM spine s LEFT JOIN dr ON dr.m = strftime(s.run_date, '%Y-%m-%d')")
    wanted = ", ".join(f"'{n}'" for n in names)
    return f"""
WITH spine AS ({_spine_sql(start, end)}),
sc AS (SELECT * FROM served_trips WHERE pickup_datetime >= TIMESTAMP '{start}'
       AND pickup_datetime < TIMESTAMP '{end}' + INTERVAL 1 DAY),
t AS (SELECT CAST(pickup_datetime AS DATE) AS d, {aggs} FROM sc GROUP BY 1),
dup AS (SELECT d, count(*) AS n FROM (
          SELECT CAST(pickup_datetime AS DATE) AS d FROM sc
          GROUP BY CAST(pickup_datetime AS DATE), pickup_datetime, dropoff_datetime, pu_location_id,
                   do_location_id, fare_amount HAVING count(*) > 1) x GROUP BY d),
np AS (SELECT count(*) AS n FROM served_trips WHERE pickup_datetime IS NULL),
z AS (SELECT pickup_date AS d, count_if(trip_count <= 0) AS g, count(DISTINCT pickup_hour) AS h
      FROM served_zone_hour WHERE pickup_date BETWEEN DATE '{start}' AND DATE '{end}' GROUP BY 1),
dr AS (SELECT metric_date AS m, count(*) AS sel, count_if(total_revenue IS NULL OR total_revenue <= 0) AS bad
       FROM served_daily GROUP BY 1),
u AS ({' UNION ALL '.join(rows)})
SELECT chk AS "check", run_date, CAST(observed AS BIGINT) AS observed,
       CASE WHEN sel = 0 THEN 'SKIP'
            WHEN (mode = 'min' AND observed >= thr) OR (mode = 'max' AND observed <= thr) THEN 'PASS'
            ELSE 'FAIL' END AS status
FROM u WHERE chk IN ({wanted})
"""


def _suite(*names) -> str:
    return suite_sql(CHECK_DAY, CHECK_DAY, names)


DQ_TIME_ORDER_SQL = _suite("dq_time_order")
DQ_FARE_SQL = _suite("dq_fare")
DQ_PASSENGERS_SQL = _suite("dq_passengers")
DQ_DISTANCE_SQL = _suite("dq_distance")
DQ_TOTAL_COVERS_FARE_SQL = _suite("dq_total_covers_fare")
DQ_ZONE_RANGE_SQL = _suite("dq_zone_range")
DQ_DURATION_SQL = _suite("dq_duration")
DQ_SPEED_SQL = _suite("dq_speed")
DQ_TIP_PCT_SQL = _suite("dq_tip_pct")
DQ_PAYMENT_TYPE_SQL = _suite("dq_payment_type")
DQ_VENDOR_SQL = _suite("dq_vendor")
DQ_DUPLICATE_TRIPS_SQL = _suite("dq_duplicate_trips")
DQ_REQUIRED_COLUMNS_SQL = _suite(*[n for n in SUITE_CHECKS if n.startswith("dq_required_columns.")])
DQ_GROUP_COUNTS_SQL = _suite("dq_group_counts")
DQ_HOUR_COVERAGE_SQL = _suite("dq_hour_coverage")
DQ_DAILY_REVENUE_SQL = _suite("dq_daily_revenue")
DQ_DERIVED_RANGES_SQL = _suite("hour_range", "speed_positive", "fare_per_mile_positive")
QUALITY_REPORT_SQL = suite_sql(CHECK_DAY, CHECK_DAY, SUITE_CHECKS)
QUALITY_REPORT_ALL_DATES_SQL = suite_sql("2023-12-01", "2024-01-31", SUITE_CHECKS)

RULE_VIOLATION_ROWS_SQL = f"""
SELECT * FROM (
  SELECT *, list_filter([
      CASE WHEN dropoff_datetime <= pickup_datetime THEN 'dq_time_order' END,
      CASE WHEN fare_amount < 0 THEN 'dq_fare' END,
      CASE WHEN passenger_count < 1 OR passenger_count > 6 THEN 'dq_passengers' END,
      CASE WHEN trip_distance < 0 THEN 'dq_distance' END,
      CASE WHEN total_amount < fare_amount THEN 'dq_total_covers_fare' END,
      CASE WHEN coalesce(pu_location_id < 1 OR pu_location_id > 265, false)
             OR coalesce(do_location_id < 1 OR do_location_id > 265, false) THEN 'dq_zone_range' END,
      CASE WHEN trip_duration_minutes <= 0 THEN 'dq_duration' END,
      CASE WHEN speed_mph > 200 THEN 'dq_speed' END,
      CASE WHEN tip_pct < 0 THEN 'dq_tip_pct' END,
      CASE WHEN payment_type NOT IN (1, 2, 3, 4, 5, 6) THEN 'dq_payment_type' END,
      CASE WHEN vendor_id NOT IN (1, 2) THEN 'dq_vendor' END
    ], lambda x: x IS NOT NULL) AS violations
  FROM served_trips WHERE {_day_sql(CHECK_DAY)}
) v WHERE len(violations) > 0
"""

SERVED_DUPLICATE_ROWS_SQL = f"""
WITH g AS (
  SELECT pickup_date, count(*) AS n FROM served_trips
  GROUP BY {", ".join(["pickup_datetime", "dropoff_datetime", "vendor_id", "passenger_count", "trip_distance",
                       "pu_location_id", "do_location_id", "payment_type", "fare_amount", "tip_amount",
                       "total_amount", "trip_duration_minutes", "speed_mph", "fare_per_mile", "tip_pct",
                       "is_airport_trip", "pickup_hour", "pickup_date"])}
)
SELECT pickup_date, CAST(sum(n) AS BIGINT) AS trip_rows, count(*) AS distinct_trips,
       CAST(sum(n - 1) AS BIGINT) AS surplus_rows, CAST(count_if(n > 1) AS BIGINT) AS repeated_groups
FROM g GROUP BY pickup_date
"""

ZONE_HOUR_DRIFT_SQL = """
WITH latest AS (
  SELECT pickup_date, pu_location_id, pickup_hour, max(report_date) AS m
  FROM served_zone_hour WHERE pickup_date IS NOT NULL GROUP BY ALL
), stored AS (
  SELECT z.pickup_date, z.pu_location_id, z.pickup_hour, max(z.trip_count) AS stored_count
  FROM served_zone_hour z JOIN latest l
    ON z.pickup_date = l.pickup_date AND z.pu_location_id IS NOT DISTINCT FROM l.pu_location_id
   AND z.pickup_hour IS NOT DISTINCT FROM l.pickup_hour AND z.report_date = l.m
  GROUP BY ALL
), rec AS (
  SELECT pickup_date, pu_location_id, pickup_hour, count(*) AS trip_rows
  FROM served_trips WHERE pickup_date IS NOT NULL GROUP BY ALL
), both_ AS (
  SELECT coalesce(s.pickup_date, r.pickup_date) AS pickup_date, s.stored_count, r.trip_rows
  FROM stored s FULL OUTER JOIN rec r
    ON s.pickup_date = r.pickup_date AND s.pu_location_id IS NOT DISTINCT FROM r.pu_location_id
   AND s.pickup_hour IS NOT DISTINCT FROM r.pickup_hour
)
SELECT pickup_date, count(stored_count) AS stored_groups, count(trip_rows) AS recomputed_groups,
       CAST(count_if(stored_count IS NULL) AS BIGINT) AS missing_groups,
       CAST(count_if(trip_rows IS NULL) AS BIGINT) AS extra_groups,
       CAST(count_if(coalesce(stored_count <> trip_rows, false)) AS BIGINT) AS changed_groups,
       CASE WHEN count_if(stored_count IS NULL) + count_if(trip_rows IS NULL) + count_if(coalesce(stored_count <> trip_rows, false)) = 0
            THEN 'PASS' ELSE 'FAIL' END AS status
FROM both_ GROUP BY pickup_date
"""

STALE_SUMMARIES_SQL = """
WITH l AS (
  SELECT pickup_date, processing_date, count(*) AS n FROM served_trips WHERE pickup_date IS NOT NULL GROUP BY ALL
), z AS (
  SELECT pickup_date, max(CAST(try_strptime(report_date, '%Y-%m-%d') AS DATE)) AS zs
  FROM served_zone_hour WHERE pickup_date IS NOT NULL GROUP BY ALL
), d AS (
  SELECT pickup_date, max(CAST(try_strptime(metric_date, '%Y-%m-%d') AS DATE)) AS ds
  FROM served_daily WHERE pickup_date IS NOT NULL GROUP BY ALL
), j AS (
  SELECT l.pickup_date, l.processing_date, l.n, z.zs, d.ds
  FROM l LEFT JOIN z ON l.pickup_date = z.pickup_date LEFT JOIN d ON l.pickup_date = d.pickup_date
)
SELECT pickup_date, CAST(sum(n) AS BIGINT) AS trip_rows, max(processing_date) AS latest_trip_load,
       max(zs) AS zone_hour_stamp, max(ds) AS daily_stamp,
       CAST(sum(CASE WHEN zs IS NULL OR processing_date > zs THEN n ELSE 0 END) AS BIGINT) AS rows_after_zone_hour,
       CAST(sum(CASE WHEN ds IS NULL OR processing_date > ds THEN n ELSE 0 END) AS BIGINT) AS rows_after_daily,
       CASE WHEN sum(CASE WHEN zs IS NULL OR processing_date > zs THEN n ELSE 0 END) = 0
             AND sum(CASE WHEN ds IS NULL OR processing_date > ds THEN n ELSE 0 END) = 0
            THEN 'PASS' ELSE 'FAIL' END AS status
FROM j GROUP BY pickup_date
"""

SUMMARY_AGREEMENT_SQL = """
WITH g AS (
  SELECT pickup_date, pu_location_id, pickup_hour, max(report_date) AS m FROM served_zone_hour
  WHERE pickup_date IS NOT NULL AND report_date IS NOT NULL GROUP BY ALL
), s AS (
  SELECT z.pickup_date, z.pu_location_id, z.pickup_hour, max(z.trip_count) AS c
  FROM served_zone_hour z JOIN g
    ON z.pickup_date = g.pickup_date AND z.pu_location_id IS NOT DISTINCT FROM g.pu_location_id
   AND z.pickup_hour IS NOT DISTINCT FROM g.pickup_hour AND z.report_date = g.m
  GROUP BY ALL
), zh AS (
  SELECT pickup_date, count(*) AS n_groups, sum(c) AS trips FROM s GROUP BY ALL
), dm AS (
  SELECT pickup_date, max(metric_date) AS m FROM served_daily
  WHERE pickup_date IS NOT NULL AND metric_date IS NOT NULL GROUP BY ALL
), dl AS (
  SELECT d.pickup_date, sum(d.total_trips) AS trips
  FROM served_daily d JOIN dm ON d.pickup_date = dm.pickup_date AND d.metric_date = dm.m GROUP BY ALL
)
SELECT coalesce(zh.pickup_date, dl.pickup_date) AS pickup_date,
       CAST(coalesce(zh.n_groups, 0) AS BIGINT) AS zone_hour_groups,
       CAST(coalesce(zh.trips, 0) AS BIGINT) AS zone_hour_trips,
       CAST(coalesce(dl.trips, 0) AS BIGINT) AS daily_trips,
       CAST(coalesce(dl.trips, 0) - coalesce(zh.trips, 0) AS BIGINT) AS difference,
       CASE WHEN coalesce(dl.trips, 0) = coalesce(zh.trips, 0) THEN 'PASS' ELSE 'FAIL' END AS status
FROM zh FULL OUTER JOIN dl ON zh.pickup_date = dl.pickup_date
"""
