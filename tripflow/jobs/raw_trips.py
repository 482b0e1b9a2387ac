"""Jobs over the raw trip records: cleaning, enrichment, derived measures, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import cleaning as C
from tripflow.operators.enrich import add_metrics, enrich_trips, serving_projection, stamp_processing
from tripflow.operators.forecast import forecast_zone_demand
from tripflow.operators.occupancy import trips_under_way as _trips_under_way
from tripflow.operators.rejects import rejected_trips, rejected_with_file, rejections_by_file
from tripflow.operators.summaries import cleaning_retention, daily_summary, load_counts, zone_hour_summary
from tripflow.operators.summaries import route_travel_times as _route_travel_times
from tripflow.quality.drift import delivery_drift as _delivery_drift
from tripflow.quality.tables import check_date_range, check_schema, corrected_copies
from tripflow.schema import CANONICAL_COLUMNS, RAW_SCHEMA
from tripflow.session import new_run_dir
from tripflow.sources.lake import write_quarantine
from tripflow.sources.raw import read_table

RAW = "trip_records"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW)


def _canonical(spark, data_dir) -> DataFrame:
    return C.to_canonical(_raw(spark, data_dir))


def _cleaned(spark, data_dir) -> DataFrame:
    return C.clean_trips(_raw(spark, data_dir))


def _fact(spark, data_dir) -> DataFrame:
    return enrich_trips(_cleaned(spark, data_dir))


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip records as delivered: nothing filtered, renamed or cast."""
    return _raw(spark, data_dir)


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.normalize_columns(_raw(spark, data_dir))


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _canonical(spark, data_dir)


def filter_required(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.filter_required(_canonical(spark, data_dir))


def filter_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.filter_time_order(_canonical(spark, data_dir))


def filter_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.filter_distance(_canonical(spark, data_dir))


def filter_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.filter_amounts(_canonical(spark, data_dir))


def filter_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.filter_passengers(_canonical(spark, data_dir))


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.drop_duplicates(_canonical(spark, data_dir))


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaned(spark, data_dir)


def rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row that cleaning or the speed rule removes, with the reason.

    The rows are written to a fresh quarantine table, one folder per reason,
    and read back from it.
    """
    return _quarantined(spark, rejected_trips(_raw(spark, data_dir)))


def quarantine_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantined rows, each with the delivered file that its copy came from."""
    return _quarantined(spark, rejected_with_file(_raw(spark, data_dir)))


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and slow travel times and the median fare per route and pickup hour."""
    return _route_travel_times(_fact(spark, data_dir))


def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips under way in each hour, the most at one instant, and the minutes they take."""
    return _trips_under_way(_fact(spark, data_dir))


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each delivered file and column, how far its values lie from those of all other files."""
    return _delivery_drift(spark, _raw(spark, data_dir))


def zone_demand_forecast(spark: SparkSession, data_dir: str, forecast_start="2024-03-11") -> DataFrame:
    """Predicted and actual trips of each pickup zone and hour in the week from ``forecast_start`` on."""
    return forecast_zone_demand(spark, _fact(spark, data_dir), forecast_start)


def _quarantined(spark: SparkSession, rows: DataFrame) -> DataFrame:
    path = new_run_dir(spark, "quarantine")
    write_quarantine(rows, path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw rows per delivered file and reason, and their share of the file."""
    return rejections_by_file(_raw(spark, data_dir))


def _metric_view(spark, data_dir, *cols) -> DataFrame:
    return add_metrics(_cleaned(spark, data_dir)).select(*cols)


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metric_view(spark, data_dir, "pickup_datetime", "dropoff_datetime", "trip_duration_minutes")


def trip_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metric_view(spark, data_dir, "pickup_datetime", "dropoff_datetime", "trip_distance", "speed_mph")


def fare_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metric_view(spark, data_dir, "trip_distance", "fare_amount", "fare_per_mile")


def fare_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metric_view(spark, data_dir, "pickup_datetime", "dropoff_datetime", "fare_amount", "fare_per_minute")


def tip_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metric_view(spark, data_dir, "fare_amount", "tip_amount", "tip_pct")


def airport_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metric_view(spark, data_dir, "pu_location_id", "do_location_id", "is_airport_trip")


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metric_view(spark, data_dir, "pickup_datetime", "pickup_hour", "pickup_date", "pickup_year",
                        "pickup_month", "pickup_day")


def enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30-column trip fact: cleaned trips, derived measures, speed rule."""
    return _fact(spark, data_dir)


def serving_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 18 served columns of the trip fact."""
    return serving_projection(_fact(spark, data_dir))


def zone_hour_from_raw(spark: SparkSession, data_dir: str, run_date="2024-04-10") -> DataFrame:
    """Zone-hour summary of the trip fact built from the raw records."""
    return zone_hour_summary(_fact(spark, data_dir), run_date)


def daily_from_raw(spark: SparkSession, data_dir: str, run_date="2024-04-10") -> DataFrame:
    """Daily summary of the trip fact built from the raw records."""
    return daily_summary(_fact(spark, data_dir), run_date)


def corrected_trip_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup date, trips of the fact kept in versions that differ only in tip and total."""
    return corrected_copies(_fact(spark, data_dir))


def retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after cleaning and the percentage kept."""
    return cleaning_retention(_raw(spark, data_dir), _cleaned(spark, data_dir))


def summary_counts(spark: SparkSession, data_dir: str, run_date="2024-04-10") -> DataFrame:
    """Row counts of a load: raw, cleaned, fact, zone-hour and daily rows."""
    return load_counts(_raw(spark, data_dir), run_date)


def processing_stamp(spark: SparkSession, data_dir: str, processing_date="2024-04-10",
                     processed_at="2024-04-10 06:00:00") -> DataFrame:
    return stamp_processing(_raw(spark, data_dir), processing_date, processed_at)


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips outside the month named by their delivered file."""
    return check_date_range(_raw(spark, data_dir))


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_schema(spark, _raw(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the same tables.

CANONICAL_TRIPS_SQL = """
SELECT TRY_CAST(trunc(VendorID) AS INTEGER) AS vendor_id,
       tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime,
       TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
       trip_distance,
       RatecodeID AS rate_code_id,
       store_and_fwd_flag,
       TRY_CAST(trunc(PULocationID) AS INTEGER) AS pu_location_id,
       TRY_CAST(trunc(DOLocationID) AS INTEGER) AS do_location_id,
       TRY_CAST(payment_type AS INTEGER) AS payment_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       total_amount, congestion_surcharge, Airport_fee AS airport_fee,
       source_file
FROM trip_records
"""

CLEAN_FILTER_SQL = """
pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
AND dropoff_datetime > pickup_datetime
AND trip_distance BETWEEN 0 AND 500
AND fare_amount BETWEEN 0 AND 1000 AND total_amount >= 0
AND passenger_count BETWEEN 1 AND 6
"""

CANONICAL_LIST = ", ".join(CANONICAL_COLUMNS)

CLEAN_TRIPS_SQL = f"""
SELECT DISTINCT {CANONICAL_LIST} FROM ({CANONICAL_TRIPS_SQL}) c WHERE {CLEAN_FILTER_SQL}
"""

METRICS_SQL = f"""
SELECT *,
  CASE WHEN trip_duration_minutes > 0 THEN trip_distance / (trip_duration_minutes / 60.0::DOUBLE) END AS speed_mph,
  CASE WHEN trip_distance > 0 THEN fare_amount / trip_distance END AS fare_per_mile,
  CASE WHEN trip_duration_minutes > 0 THEN fare_amount / trip_duration_minutes END AS fare_per_minute,
  CASE WHEN fare_amount > 0 THEN tip_amount / fare_amount * 100.0::DOUBLE ELSE 0.0::DOUBLE END AS tip_pct,
  (pu_location_id IN (1, 132, 138) OR do_location_id IN (1, 132, 138)) AS is_airport_trip,
  CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
  CAST(pickup_datetime AS DATE) AS pickup_date,
  CAST(year(pickup_datetime) AS INTEGER) AS pickup_year,
  CAST(month(pickup_datetime) AS INTEGER) AS pickup_month,
  CAST(day(pickup_datetime) AS INTEGER) AS pickup_day
FROM (
  SELECT *, (epoch_us(dropoff_datetime) // 1000000 - epoch_us(pickup_datetime) // 1000000) / 60.0::DOUBLE
            AS trip_duration_minutes
  FROM ({CLEAN_TRIPS_SQL}) k
) m
"""

ENRICH_TRIPS_SQL = f"""
SELECT {CANONICAL_LIST}, trip_duration_minutes, speed_mph, fare_per_mile, fare_per_minute, tip_pct,
       is_airport_trip, pickup_hour, pickup_date, pickup_year, pickup_month, pickup_day
FROM ({METRICS_SQL}) e WHERE speed_mph IS NULL OR speed_mph <= 200
"""

READ_RAW_SQL = "SELECT * FROM trip_records"
NORMALIZE_COLUMNS_SQL = """
SELECT VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       passenger_count, trip_distance, RatecodeID AS rate_code_id, store_and_fwd_flag,
       PULocationID AS pu_location_id, DOLocationID AS do_location_id, payment_type, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
       Airport_fee AS airport_fee, source_file
FROM trip_records
"""
CAST_COLUMNS_SQL = CANONICAL_TRIPS_SQL
FILTER_REQUIRED_SQL = f"""SELECT * FROM ({CANONICAL_TRIPS_SQL}) c
WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
  AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL"""
FILTER_TIME_ORDER_SQL = f"SELECT * FROM ({CANONICAL_TRIPS_SQL}) c WHERE dropoff_datetime > pickup_datetime"
FILTER_DISTANCE_SQL = f"SELECT * FROM ({CANONICAL_TRIPS_SQL}) c WHERE trip_distance BETWEEN 0 AND 500"
FILTER_AMOUNTS_SQL = f"""SELECT * FROM ({CANONICAL_TRIPS_SQL}) c
WHERE fare_amount BETWEEN 0 AND 1000 AND total_amount >= 0"""
FILTER_PASSENGERS_SQL = f"SELECT * FROM ({CANONICAL_TRIPS_SQL}) c WHERE passenger_count BETWEEN 1 AND 6"
DROP_DUPLICATES_SQL = f"SELECT DISTINCT {CANONICAL_LIST} FROM ({CANONICAL_TRIPS_SQL}) c"

TRIP_DURATION_SQL = f"SELECT pickup_datetime, dropoff_datetime, trip_duration_minutes FROM ({METRICS_SQL}) x"
TRIP_SPEED_SQL = f"SELECT pickup_datetime, dropoff_datetime, trip_distance, speed_mph FROM ({METRICS_SQL}) x"
FARE_PER_MILE_SQL = f"SELECT trip_distance, fare_amount, fare_per_mile FROM ({METRICS_SQL}) x"
FARE_PER_MINUTE_SQL = f"SELECT pickup_datetime, dropoff_datetime, fare_amount, fare_per_minute FROM ({METRICS_SQL}) x"
TIP_PCT_SQL = f"SELECT fare_amount, tip_amount, tip_pct FROM ({METRICS_SQL}) x"
AIRPORT_FLAG_SQL = f"SELECT pu_location_id, do_location_id, is_airport_trip FROM ({METRICS_SQL}) x"
CALENDAR_PARTS_SQL = f"""SELECT pickup_datetime, pickup_hour, pickup_date, pickup_year, pickup_month, pickup_day
FROM ({METRICS_SQL}) x"""

SERVING_PROJECTION_SQL = f"""
SELECT pickup_datetime, dropoff_datetime, vendor_id, passenger_count, trip_distance, pu_location_id,
       do_location_id, payment_type, fare_amount, tip_amount, total_amount, trip_duration_minutes, speed_mph,
       fare_per_mile, tip_pct, is_airport_trip, pickup_hour, pickup_date
FROM ({ENRICH_TRIPS_SQL}) f
"""

ZONE_HOUR_MEASURES_SQL = """
  count(*) AS trip_count,
  CAST(sum(passenger_count) AS BIGINT) AS total_passengers,
  avg(trip_distance) AS avg_distance_miles,
  avg(trip_duration_minutes) AS avg_duration_minutes,
  avg(fare_amount) AS avg_fare,
  avg(tip_amount) AS avg_tip,
  avg(tip_pct) AS avg_tip_pct,
  sum(total_amount) AS total_revenue,
  avg(speed_mph) AS avg_speed_mph,
  CAST(count_if(coalesce(is_airport_trip, false)) AS BIGINT) AS airport_trips,
  count(DISTINCT do_location_id) AS unique_destinations
"""

ZONE_HOUR_FROM_RAW_SQL = f"""
SELECT pickup_date, pu_location_id, pickup_hour, {ZONE_HOUR_MEASURES_SQL},
       DATE '2024-04-10' AS report_date
FROM ({ENRICH_TRIPS_SQL}) f
GROUP BY pickup_date, pu_location_id, pickup_hour
"""

CLEANING_RETENTION_SQL = f"""
SELECT r.n AS rows_in, c.n AS rows_out,
       CASE WHEN r.n = 0 THEN 0.0 ELSE c.n * 100.0::DOUBLE / r.n END AS pct_kept
FROM (SELECT count(*) AS n FROM trip_records) r, (SELECT count(*) AS n FROM ({CLEAN_TRIPS_SQL}) k) c
"""

RUN_SUMMARY_SQL = f"""
WITH f AS ({ENRICH_TRIPS_SQL})
SELECT DATE '2024-04-10' AS run_date,
       (SELECT count(*) FROM trip_records) AS raw_rows,
       (SELECT count(*) FROM ({CLEAN_TRIPS_SQL}) k) AS cleaned_rows,
       (SELECT count(*) FROM f) AS fact_rows,
       (SELECT count(*) FROM (SELECT DISTINCT pickup_date, pu_location_id, pickup_hour FROM f) z) AS zone_hour_rows,
       (SELECT count(DISTINCT pickup_date) + max(CASE WHEN pickup_date IS NULL THEN 1 ELSE 0 END) FROM f) AS daily_rows
"""

STAMP_PROCESSING_SQL = """
SELECT *, DATE '2024-04-10' AS processing_date, TIMESTAMP '2024-04-10 06:00:00' AS processed_at FROM trip_records
"""

REASON_SQL = """
    CASE
      WHEN NOT coalesce(pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
                        AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL, false) THEN 'required'
      WHEN NOT coalesce(dropoff_datetime > pickup_datetime, false) THEN 'time_order'
      WHEN NOT coalesce(trip_distance BETWEEN 0 AND 500, false) THEN 'distance'
      WHEN NOT coalesce(fare_amount BETWEEN 0 AND 1000 AND total_amount >= 0, false) THEN 'amounts'
      WHEN NOT coalesce(passenger_count BETWEEN 1 AND 6, false) THEN 'passengers'
    END"""

REJECTED_TRIPS_SQL = f"""
WITH c AS ({CANONICAL_TRIPS_SQL}),
r AS (
  SELECT {CANONICAL_LIST}, {REASON_SQL} AS reason
  FROM c
),
p AS (
  SELECT {CANONICAL_LIST}, row_number() OVER (PARTITION BY {CANONICAL_LIST}) AS rn FROM r WHERE reason IS NULL
)
SELECT {CANONICAL_LIST}, reason FROM r WHERE reason IS NOT NULL
UNION ALL
SELECT {CANONICAL_LIST}, 'duplicate' FROM p WHERE rn > 1
UNION ALL
SELECT {CANONICAL_LIST}, 'speed' FROM ({METRICS_SQL}) m WHERE speed_mph > 200
"""

QUARANTINE_LINEAGE_SQL = f"""
WITH r AS (
  SELECT {CANONICAL_LIST}, source_file, {REASON_SQL} AS reason
  FROM ({CANONICAL_TRIPS_SQL}) c
),
p AS (
  SELECT *, row_number() OVER (PARTITION BY {CANONICAL_LIST} ORDER BY source_file) AS rn FROM r WHERE reason IS NULL
)
SELECT {CANONICAL_LIST}, source_file, reason FROM r WHERE reason IS NOT NULL
UNION ALL
SELECT {CANONICAL_LIST}, source_file, 'duplicate' FROM p WHERE rn > 1
UNION ALL
SELECT {CANONICAL_LIST}, source_file, 'speed' FROM p
WHERE rn = 1 AND epoch_us(dropoff_datetime) // 1000000 > epoch_us(pickup_datetime) // 1000000
  AND trip_distance / ((epoch_us(dropoff_datetime) // 1000000 - epoch_us(pickup_datetime) // 1000000) / 60.0::DOUBLE / 60.0::DOUBLE) > 200
"""

ROUTE_TRAVEL_TIMES_SQL = f"""
SELECT pu_location_id, do_location_id, pickup_hour, count(*) AS trips,
       quantile_cont(trip_duration_minutes, 0.5) AS median_minutes,
       quantile_cont(trip_duration_minutes, 0.9) AS p90_minutes, quantile_cont(fare_amount, 0.5) AS median_fare
FROM ({ENRICH_TRIPS_SQL}) f GROUP BY ALL
"""

CHECK_DATE_RANGE_SQL = """
WITH f AS (
  SELECT source_file, tpep_pickup_datetime AS t,
         string_split(regexp_replace(source_file, '\\.parquet$', ''), '_') AS tok
  FROM trip_records
), g AS (
  SELECT *, CASE WHEN len(tok) >= 3 AND len(string_split(tok[3], '-')) = 2
                 THEN try_strptime(tok[3] || '-01', '%Y-%m-%d') END AS parsed
  FROM f
), h AS (
  SELECT source_file, t, coalesce(CAST(CAST(parsed AS DATE) AS TIMESTAMP), TIMESTAMP '2024-01-01') AS range_start
  FROM g
)
SELECT source_file, range_start, range_start + INTERVAL 1 MONTH AS range_end,
       CAST(count_if(t < range_start OR t >= range_start + INTERVAL 1 MONTH) AS BIGINT) AS observed,
       CASE WHEN count_if(t < range_start OR t >= range_start + INTERVAL 1 MONTH) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM h GROUP BY source_file, range_start
"""

QUARANTINE_SUMMARY_SQL = f"""
WITH g AS (
  SELECT {CANONICAL_LIST}, {REASON_SQL} AS reason, source_file, count(*) AS n
  FROM ({CANONICAL_TRIPS_SQL}) c
  GROUP BY ALL
), p AS (
  SELECT *, row_number() OVER (PARTITION BY {CANONICAL_LIST} ORDER BY source_file NULLS FIRST) = 1 AS is_first
  FROM g WHERE reason IS NULL
), s AS (
  SELECT source_file, CASE WHEN d > 0 THEN trip_distance / (d / 60.0::DOUBLE) END AS speed_mph
  FROM (SELECT *, (epoch_us(dropoff_datetime) // 1000000 - epoch_us(pickup_datetime) // 1000000) / 60.0::DOUBLE AS d
        FROM p WHERE is_first) x
), r AS (
  SELECT source_file, reason, n FROM g WHERE reason IS NOT NULL
  UNION ALL SELECT source_file, 'duplicate', n - CASE WHEN is_first THEN 1 ELSE 0 END FROM p
  UNION ALL SELECT source_file, 'speed', 1 FROM s WHERE speed_mph > 200
), k AS (
  SELECT source_file, reason, sum(n) AS rejected_rows FROM r GROUP BY ALL HAVING sum(n) > 0
), t AS (SELECT source_file, sum(n) AS file_rows FROM g GROUP BY ALL)
SELECT k.source_file, k.reason, CAST(k.rejected_rows AS BIGINT) AS rejected_rows,
       CAST(t.file_rows AS BIGINT) AS file_rows, k.rejected_rows * 100.0::DOUBLE / t.file_rows AS pct_of_file
FROM k JOIN t ON k.source_file IS NOT DISTINCT FROM t.source_file
"""

_VERSION_KEY_LIST = ", ".join(c for c in CANONICAL_COLUMNS if c not in ("tip_amount", "total_amount"))

CORRECTED_TRIP_COPIES_SQL = f"""
WITH g AS (
  SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS n
  FROM ({ENRICH_TRIPS_SQL}) f
  GROUP BY {_VERSION_KEY_LIST}
)
SELECT pickup_date, CAST(sum(n) AS BIGINT) AS trip_rows, count(*) AS trips,
       CAST(count_if(n > 1) AS BIGINT) AS corrected_trips, CAST(sum(n - 1) AS BIGINT) AS extra_versions,
       CASE WHEN count_if(n > 1) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM g GROUP BY pickup_date
"""

# Expected raw trip columns and their types, in source order.
_EXPECTED_RAW = [
    ("VendorID", "int"), ("tpep_pickup_datetime", "timestamp_ntz"), ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "int"), ("trip_distance", "double"), ("RatecodeID", "double"),
    ("store_and_fwd_flag", "string"), ("PULocationID", "int"), ("DOLocationID", "int"), ("payment_type", "int"),
    ("fare_amount", "double"), ("extra", "double"), ("mta_tax", "double"), ("tip_amount", "double"),
    ("tolls_amount", "double"), ("improvement_surcharge", "double"), ("total_amount", "double"),
    ("congestion_surcharge", "double"), ("Airport_fee", "double"),
]

_DUCK_CAST = {"int": "INTEGER", "double": "DOUBLE", "string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}


def _uncastable_sql(column: str, expected: str) -> str:
    value = f"trunc({column})" if expected == "int" else column
    return f"count_if({column} IS NOT NULL AND TRY_CAST({column} AS {_DUCK_CAST[expected]}) IS NULL) AS {column}"


_EXPECTED_RAW_SQL = ", ".join(f"('{c}', '{t}')" for c, t in _EXPECTED_RAW)
_UNCASTABLE_SQL = ",\n  ".join(_uncastable_sql(c, t) for c, t in _EXPECTED_RAW)

CHECK_SCHEMA_SQL = f"""
WITH expected(column_name, expected_type) AS (VALUES {_EXPECTED_RAW_SQL}),
actual AS (
  SELECT column_name,
         CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
              WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
              WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(column_type) END AS actual_type
  FROM (DESCRIBE trip_records)
),
counts AS (SELECT {_UNCASTABLE_SQL} FROM trip_records),
u AS (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE uncastable)
SELECT coalesce(e.column_name, a.column_name) AS column_name, e.expected_type, a.actual_type,
       CASE WHEN a.column_name IS NULL THEN 'missing' WHEN e.column_name IS NULL THEN 'extra'
            WHEN e.expected_type = a.actual_type
              OR (e.expected_type IN ('timestamp', 'timestamp_ntz') AND a.actual_type IN ('timestamp', 'timestamp_ntz'))
            THEN 'ok' ELSE 'mistyped' END AS issue,
       CAST(coalesce(u.uncastable, 0) AS BIGINT) AS uncastable
FROM expected e FULL OUTER JOIN actual a ON lower(e.column_name) = lower(a.column_name)
LEFT JOIN u ON e.column_name IS NOT NULL AND a.column_name IS NOT NULL AND lower(u.column_name) = lower(e.column_name)
"""

TRIPS_UNDER_WAY_SQL = f"""
WITH parts AS (
  SELECT hour_start, greatest(pickup_datetime, hour_start) AS enters, least(dropoff_datetime, hour_start + INTERVAL 1 HOUR) AS leaves
  FROM (
    SELECT pickup_datetime, dropoff_datetime,
      unnest(generate_series(date_trunc('hour', pickup_datetime), dropoff_datetime - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour_start
    FROM ({ENRICH_TRIPS_SQL}) f
  ) h
),
changes AS (SELECT hour_start, enters AS instant, 1 AS change FROM parts UNION ALL SELECT hour_start, leaves, -1 FROM parts),
levels AS (SELECT hour_start, sum(change) OVER (PARTITION BY hour_start ORDER BY instant) AS level FROM changes)
SELECT p.hour_start, p.trips, l.peak_trips, p.busy_minutes
FROM (SELECT hour_start, count(*) AS trips, sum(epoch_us(leaves) - epoch_us(enters)) / 60000000.0::DOUBLE AS busy_minutes FROM parts GROUP BY hour_start) p
JOIN (SELECT hour_start, CAST(max(level) AS BIGINT) AS peak_trips FROM levels GROUP BY hour_start) l USING (hour_start)
"""

_DRIFT_COLUMN_SQL = """
SELECT f.source_file, '{column}' AS column_name, f.n AS file_rows, f.nulls / f.n AS null_share,
  (a.nulls - f.nulls) / nullif(a.n - f.n, 0) AS rest_null_share,
  (SELECT max(abs(own / nullif(f.n - f.nulls, 0) - (up_to - own) / nullif(a.n - a.nulls - f.n + f.nulls, 0)))
   FROM (
     SELECT sum(sum(1)) OVER (ORDER BY {column}) AS up_to, sum(count_if(source_file = f.source_file)) OVER (ORDER BY {column}) AS own
     FROM trip_records WHERE {column} IS NOT NULL GROUP BY {column}
   ) v) AS distance
FROM (SELECT source_file, count(*) AS n, count_if({column} IS NULL) AS nulls FROM trip_records GROUP BY source_file) f,
  (SELECT count(*) AS n, count_if({column} IS NULL) AS nulls FROM trip_records) a
"""

DELIVERY_DRIFT_SQL = " UNION ALL ".join(
    _DRIFT_COLUMN_SQL.format(column=field.name)
    for field in RAW_SCHEMA if field.name not in ("tpep_pickup_datetime", "tpep_dropoff_datetime", "source_file")
)
