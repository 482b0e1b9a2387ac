"""Jobs that store tables: lake writes, upserts, landing, loads and serving refresh.

Outputs go to a fresh folder under the session's shared work folder
(``spark.checkpoint.dir``), and each job returns what it stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.config import QualityRules, parse_date
from tripflow.operators.cleaning import clean_trips, cleaning_filter, to_canonical
from tripflow.operators.enrich import enrich_trips, serving_projection
from tripflow.operators.merge import upsert as _upsert
from tripflow.operators.outliers import fences_from_sketches
from tripflow.operators.states import zone_hour_from_states
from tripflow.operators.summaries import LATE_LOAD_AFTER_DAYS, daily_summary, zone_hour_summary
from tripflow.plans.backfill import backfill
from tripflow.plans.checked_load import load_and_check
from tripflow.plans.corrections import settle_trips
from tripflow.plans.history import HISTORY_COLUMNS, FiguresHistory, record_landings
from tripflow.plans.load import LakeLayout, load_batch, new_serving_rows, read_trips, refresh_summary, serving_frame
from tripflow.plans.running_summaries import RunningSummaries, add_trips
from tripflow.jobs.raw_trips import CANONICAL_LIST, CANONICAL_TRIPS_SQL, CLEAN_FILTER_SQL, ENRICH_TRIPS_SQL, SERVING_PROJECTION_SQL, ZONE_HOUR_FROM_RAW_SQL
from tripflow.jobs.served import SUITE_CHECKS, gate_sql, suite_sql
from tripflow.quality.suite import DUPLICATE_KEYS
from tripflow.schema import CANONICAL_COLUMNS, SERVING_TRIP_COLUMNS, ZONE_HOUR_KEYS
from tripflow.session import new_run_dir
from tripflow.sources import landing as L
from tripflow.sources.jdbc import write_jdbc
from tripflow.sources.lake import write_partitioned as _write_partitioned, write_processed as _write_processed
from tripflow.sources.raw import read_table
from tripflow.sources.serving_conf import serving_from_conf


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the served trips partitioned by pickup date, replacing the folder; read back."""
    trips = read_table(spark, data_dir, "served_trips")
    out = new_run_dir(spark, "served_trips")
    _write_partitioned(trips, out, ["pickup_date"])
    return spark.read.schema(trips.schema).parquet(out).select(*trips.columns)


def write_processed(spark: SparkSession, data_dir: str, output_container: str = "processed") -> DataFrame:
    """Store the enriched trip fact under the processed area by pickup date; read back."""
    fact = enrich_trips(clean_trips(read_table(spark, data_dir, "trip_records")))
    path = _write_processed(fact, new_run_dir(spark, "lake"), output_container)
    return spark.read.schema(fact.schema).parquet(path).select(*fact.columns)


def _text_report_date(df: DataFrame) -> DataFrame:
    return df.withColumn("report_date", F.date_format("report_date", "yyyy-MM-dd"))


def upsert(spark: SparkSession, data_dir: str, run_date="2024-04-10") -> DataFrame:
    """Merge the January zone-hour rows recomputed from stored trips into the stored zone-hour table."""
    target = read_table(spark, data_dir, "served_zone_hour")
    trips = read_table(spark, data_dir, "served_trips")
    january = trips.where(F.col("pickup_date").between(F.lit(parse_date("2024-01-01")), F.lit(parse_date("2024-01-31"))))
    source = _text_report_date(zone_hour_summary(january, run_date))
    # Staged once, the small new summary serves the key check, the join and the
    # anti-join without summarising the trips three times.
    source_path = new_run_dir(spark, "upsert_source")
    source.select(*target.columns).write.mode("overwrite").parquet(source_path)
    return _upsert(target, spark.read.parquet(source_path), ZONE_HOUR_KEYS)


def land_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """File every delivered trip file under its landing folders; list what was landed."""
    raw = read_table(spark, data_dir, "trip_records")
    root = new_run_dir(spark, "landing")
    L.land_raw(raw, root)
    landed = L.landed_files(spark, root)
    return landed.select(
        "source_file", "landing_year", "landing_month", "landing_day",
        F.concat_ws("/", F.lit(L.LANDING_PREFIX), "landing_year", "landing_month", "landing_day", "source_file")
        .alias("landing_path"),
        "fallback", "records",
    )


def run_date_from_path(spark: SparkSession, data_dir: str, fallback_date="2024-01-01") -> DataFrame:
    return L.run_date_from_path(read_table(spark, data_dir, "landed_objects"), fallback_date)


def raw_manifest(spark: SparkSession, data_dir: str, prefix: str = "taxi-landing/2024/") -> DataFrame:
    return L.raw_manifest(read_table(spark, data_dir, "landed_objects"), read_table(spark, data_dir, "trip_records"), prefix)


def landing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file, how long after the end of its month it landed, with re-landings counted."""
    return L.landing_lag(read_table(spark, data_dir, "landed_objects"), read_table(spark, data_dir, "trip_records"))


def serve_new_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected trips the serving trips table lacks (multiset); appended when serving is configured."""
    fact = enrich_trips(clean_trips(read_table(spark, data_dir, "trip_records")))
    served = read_table(spark, data_dir, "served_trips").select(*SERVING_TRIP_COLUMNS)
    cfg = serving_from_conf(spark)
    if cfg.enabled:  # compare with what the rows are appended to, so that a second run adds nothing
        served = serving_frame(spark, cfg, cfg.trips_table, served).select(*SERVING_TRIP_COLUMNS)
    missing = new_serving_rows(serving_projection(fact), served)
    if cfg.enabled:
        staged = new_run_dir(spark, "serve_new_trips")
        missing.write.mode("overwrite").parquet(staged)
        missing = spark.read.parquet(staged)
        write_jdbc(missing, cfg, cfg.trips_table, mode="append")
    return missing


def refresh_serving_summaries(spark: SparkSession, data_dir: str, run_date="2024-04-10") -> DataFrame:
    """Serving zone-hour content with every date found in the new summary replaced by fresh rows."""
    current = read_table(spark, data_dir, "served_zone_hour")
    fact = enrich_trips(clean_trips(read_table(spark, data_dir, "trip_records")))
    fresh = _text_report_date(zone_hour_summary(fact, run_date))
    # The new summary is small; staged once, it serves both its dates and its
    # rows, so the raw records are cleaned and summarised a single time.
    fresh_path = new_run_dir(spark, "fresh_zone_hour")
    fresh.write.mode("overwrite").parquet(fresh_path)
    fresh = spark.read.parquet(fresh_path)
    content = refresh_summary(current, fresh.select(*current.columns))
    cfg = serving_from_conf(spark)
    if cfg.enabled:
        staged = new_run_dir(spark, "serving_zone_hour")
        content.write.mode("overwrite").parquet(staged)
        content = spark.read.parquet(staged)
        write_jdbc(content, cfg, cfg.zone_hour_table, mode="overwrite")
    return content


def repair_serving_tables(spark: SparkSession, data_dir: str, run_date="2024-04-10") -> DataFrame:
    """Keep one row of each served trip and rebuild both summaries from these; return the zone-hour table.

    Rows that agree in all served columns are one trip, kept with its earliest processing
    date. The repaired tables are stored in full before those of a configured serving
    database are replaced, so an interrupted repair can be finished from them.
    """
    cfg = serving_from_conf(spark)
    served = read_table(spark, data_dir, "served_trips")
    if cfg.enabled:
        served = serving_frame(spark, cfg, cfg.trips_table, served)
    loads = [F.min(c).alias(c) for c in served.columns if c not in SERVING_TRIP_COLUMNS]
    trips = served.groupBy(*SERVING_TRIP_COLUMNS).agg(*loads or [F.count(F.lit(1)).alias("_n")]).select(*served.columns)

    root = new_run_dir(spark, "repaired_serving")
    trips.write.parquet(f"{root}/trips")
    trips = spark.read.parquet(f"{root}/trips")
    _text_report_date(zone_hour_summary(trips, run_date)).write.parquet(f"{root}/zone_hour")
    daily = daily_summary(trips, run_date).withColumn("metric_date", F.date_format("metric_date", "yyyy-MM-dd"))
    daily.write.parquet(f"{root}/daily")
    for name, table in (("trips", cfg.trips_table), ("zone_hour", cfg.zone_hour_table), ("daily", cfg.daily_table)):
        write_jdbc(spark.read.parquet(f"{root}/{name}"), cfg, table, mode="overwrite")
    return spark.read.parquet(f"{root}/zone_hour")


def monthly_trip_load(spark: SparkSession, data_dir: str, run_date="2024-04-10") -> DataFrame:
    """Load the raw trip records end to end into a fresh lake; return the stored trip fact.

    Serving tables are loaded when ``spark.tripflow.serving.url`` is set and
    skipped otherwise.
    """
    raw = read_table(spark, data_dir, "trip_records")
    root = new_run_dir(spark, "lake")
    load_batch(spark, raw, root, run_date, serving_from_conf(spark))
    return read_trips(spark, LakeLayout(root))


def load_and_validate(spark: SparkSession, data_dir: str, run_date="2024-04-10", min_rows: int = 1000) -> DataFrame:
    """Load the raw trip records into fresh tables and check every loaded date there.

    Dates that pass the gate are checked by the quality suite too. A configured serving
    database is loaded and checked in place of the lake.
    """
    raw = read_table(spark, data_dir, "trip_records")
    return load_and_check(spark, raw, new_run_dir(spark, "lake"), run_date, serving_from_conf(spark), rules=QualityRules(min_rows=min_rows))


def backfill_landings(spark: SparkSession, data_dir: str, run_date="2024-04-10") -> DataFrame:
    """Load every landed file into a fresh lake; report each landing as a run of its own."""
    landings, raw = read_table(spark, data_dir, "landed_objects"), read_table(spark, data_dir, "trip_records")
    return backfill(spark, landings, raw, new_run_dir(spark, "lake"), run_date)


def settle_corrected_trips(spark: SparkSession, data_dir: str, run_date="2024-04-10") -> DataFrame:
    """Store one current version of each trip and its replaced versions apart; return the current amounts."""
    raw, landings = read_table(spark, data_dir, "trip_records"), read_table(spark, data_dir, "landed_objects")
    current = settle_trips(spark, raw, landings, new_run_dir(spark, "settled"), run_date)
    return current.select(*DUPLICATE_KEYS, "tip_amount", "total_amount", "versions")


def daily_figures_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The figures of each day after every landing that brought new trips of it."""
    raw, landings = read_table(spark, data_dir, "trip_records"), read_table(spark, data_dir, "landed_objects")
    history = FiguresHistory(new_run_dir(spark, "figures"))
    record_landings(spark, landings, raw, history.root)
    return history.read(spark, "versions").select(*HISTORY_COLUMNS)


def _summaries_with_late_trips(spark: SparkSession, data_dir: str) -> RunningSummaries:
    """Running summaries of the trips that landed in time, updated by those that landed late."""
    raw, landings = read_table(spark, data_dir, "trip_records"), read_table(spark, data_dir, "landed_objects")
    store = RunningSummaries(new_run_dir(spark, "running"))
    landed = landings.groupBy(F.col("file_name").alias("source_file")).agg(F.min("landed_at").alias("landed_at"))
    valid = to_canonical(raw).where(cleaning_filter()).join(landed, "source_file", "left")
    trips = enrich_trips(valid.groupBy(*CANONICAL_COLUMNS).agg(F.min("landed_at").alias("landed_at")))
    days = F.datediff("landed_at", F.last_day("pickup_date"))
    trips.withColumn("late", F.coalesce(days > LATE_LOAD_AFTER_DAYS, F.lit(False))).write.partitionBy("late").parquet(store.path("trips"))
    trips = spark.read.schema(trips.schema.add("late", "boolean")).parquet(store.path("trips"))
    add_trips(trips.where("not late"), store.root, "in time")
    add_trips(trips.where("late"), store.root, "late")
    return store


def late_trip_summaries(spark: SparkSession, data_dir: str, run_date="2024-04-10") -> DataFrame:
    """The zone-hour summary of trips that landed in time, updated by late ones without a recount."""
    return zone_hour_from_states(_summaries_with_late_trips(spark, data_dir).read(spark, "states"), run_date)


def monthly_fare_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usual range of fares per month and pickup zone, from the stored sketches of each date."""
    fares = _summaries_with_late_trips(spark, data_dir).read(spark, "fares")
    return fences_from_sketches(fares.withColumn("month", F.trunc("pickup_date", "month")), ["month", "pu_location_id"])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the same tables.

WRITE_PARTITIONED_SQL = "SELECT * FROM served_trips"

LOAD_AND_VALIDATE_SQL = f"""
WITH served_trips AS ({SERVING_PROJECTION_SQL}),
served_zone_hour AS (
  SELECT pickup_date, pu_location_id, pickup_hour, count(*) AS trip_count FROM served_trips GROUP BY ALL
),
served_daily AS (
  SELECT pickup_date, '2024-04-10' AS metric_date, sum(total_amount) AS total_revenue FROM served_trips GROUP BY pickup_date
),
gate AS (
  SELECT 'gate' AS suite, "check", run_date, observed, status FROM ({gate_sql("2001-01-01", "2030-12-31")}) g
  WHERE run_date IN (SELECT pickup_date FROM served_trips)
)
SELECT * FROM gate
UNION ALL
SELECT 'quality', "check", run_date, observed, status FROM ({suite_sql("2001-01-01", "2030-12-31", SUITE_CHECKS)}) q
WHERE run_date IN (SELECT run_date FROM gate WHERE "check" = 'all' AND status = 'PASS')
"""

RUN_DATE_FROM_PATH_SQL = """
WITH p AS (
  SELECT landing_id, object_path, trim(run_date_param, ' ') AS prm,
         regexp_extract(object_path, '(?:^|/)(\\d{4})/(\\d{2})/(\\d{2})/[^/]+$', ['y', 'm', 'd']) AS ymd
  FROM landed_objects
), q AS (
  SELECT landing_id, object_path,
         CASE WHEN regexp_full_match(prm, '\\d{4}-\\d{2}-\\d{2}') THEN CAST(try_strptime(prm, '%Y-%m-%d') AS DATE) END AS from_param,
         CASE WHEN ymd.y <> '' THEN CAST(try_strptime(ymd.y || '-' || ymd.m || '-' || ymd.d, '%Y-%m-%d') AS DATE) END AS from_path
  FROM p
)
SELECT landing_id, object_path, coalesce(from_param, from_path, DATE '2024-01-01') AS run_date,
       CASE WHEN from_param IS NOT NULL THEN 'param' WHEN from_path IS NOT NULL THEN 'path' ELSE 'fallback' END AS source
FROM q
"""

RAW_MANIFEST_SQL = """
WITH u AS (SELECT * FROM landed_objects WHERE starts_with(object_path, 'taxi-landing/2024/')),
m AS (
  SELECT object_path, arg_max(file_name, (landed_at, landing_id)) AS file_name, count(*) AS landings,
         max(landed_at) AS last_landed_at, arg_max(size_bytes, (landed_at, landing_id)) AS size_bytes
  FROM u GROUP BY object_path
),
r AS (SELECT source_file, count(*) AS n FROM trip_records GROUP BY source_file)
SELECT m.object_path, m.file_name, m.landings, m.last_landed_at, m.size_bytes, CAST(coalesce(r.n, 0) AS BIGINT) AS records
FROM m LEFT JOIN r ON r.source_file = m.file_name
"""

LAND_RAW_SQL = """
WITH f AS (
  SELECT source_file, count(*) AS records,
         string_split(regexp_replace(source_file, '\\.parquet$', ''), '_') AS tok
  FROM trip_records GROUP BY source_file
), g AS (
  SELECT *, len(tok) >= 3 AND len(string_split(tok[3], '-')) = 2 AS ok FROM f
)
SELECT source_file,
       CASE WHEN ok THEN string_split(tok[3], '-')[1] ELSE '2024' END AS landing_year,
       CASE WHEN ok THEN string_split(tok[3], '-')[2] ELSE '01' END AS landing_month,
       '01' AS landing_day,
       'taxi-landing/' || (CASE WHEN ok THEN string_split(tok[3], '-')[1] ELSE '2024' END) || '/'
         || (CASE WHEN ok THEN string_split(tok[3], '-')[2] ELSE '01' END) || '/01/' || source_file AS landing_path,
       NOT ok AS fallback, records
FROM g
"""

WRITE_PROCESSED_SQL = ENRICH_TRIPS_SQL
MONTHLY_TRIP_LOAD_SQL = ENRICH_TRIPS_SQL
LATE_TRIP_SUMMARIES_SQL = ZONE_HOUR_FROM_RAW_SQL

SERVE_NEW_TRIPS_SQL = f"""
{SERVING_PROJECTION_SQL}
EXCEPT ALL
SELECT {", ".join(SERVING_TRIP_COLUMNS)} FROM served_trips
"""

_ZONE_HOUR_TEXT_SQL = f"""
SELECT * REPLACE (strftime(report_date, '%Y-%m-%d') AS report_date) FROM ({ZONE_HOUR_FROM_RAW_SQL}) z
"""

REFRESH_SERVING_SUMMARIES_SQL = f"""
WITH fresh AS ({_ZONE_HOUR_TEXT_SQL})
SELECT * FROM served_zone_hour c
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.pickup_date IS NOT DISTINCT FROM c.pickup_date)
UNION ALL
SELECT * FROM fresh
"""

_KEY_MATCH = " AND ".join(f"s.{k} IS NOT DISTINCT FROM t.{k}" for k in ZONE_HOUR_KEYS)

_ZONE_HOUR_SELECT = """SELECT pickup_date, pu_location_id, pickup_hour,
    count(*) AS trip_count, CAST(sum(passenger_count) AS BIGINT) AS total_passengers,
    avg(trip_distance) AS avg_distance_miles, avg(trip_duration_minutes) AS avg_duration_minutes,
    avg(fare_amount) AS avg_fare, avg(tip_amount) AS avg_tip, avg(tip_pct) AS avg_tip_pct,
    sum(total_amount) AS total_revenue, avg(speed_mph) AS avg_speed_mph,
    CAST(count_if(coalesce(is_airport_trip, false)) AS BIGINT) AS airport_trips,
    count(DISTINCT do_location_id) AS unique_destinations, '2024-04-10' AS report_date"""

UPSERT_SQL = f"""
WITH src AS (
  {_ZONE_HOUR_SELECT}
  FROM served_trips WHERE pickup_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
  GROUP BY pickup_date, pu_location_id, pickup_hour
)
SELECT t.* FROM served_zone_hour t WHERE NOT EXISTS (SELECT 1 FROM src s WHERE {_KEY_MATCH})
UNION ALL
SELECT s.* FROM served_zone_hour t JOIN src s ON {_KEY_MATCH}
UNION ALL
SELECT s.* FROM src s WHERE NOT EXISTS (SELECT 1 FROM served_zone_hour t WHERE {_KEY_MATCH})
"""

LANDING_LAG_SQL = """
WITH l AS (
  SELECT file_name, count(*) AS landings, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
  FROM landed_objects GROUP BY file_name
), m AS (
  SELECT *, string_split(regexp_replace(file_name, '\\.parquet$', ''), '_') AS tok FROM l
), c AS (
  SELECT *, CASE WHEN len(tok) >= 3 AND len(string_split(tok[3], '-')) = 2
                 THEN CAST(try_strptime(tok[3] || '-01', '%Y-%m-%d') AS DATE) END AS covered_month
  FROM m
), e AS (
  SELECT *, (epoch_us(first_landed_at) - epoch_us(CAST(covered_month + INTERVAL 1 MONTH AS TIMESTAMP)))
              / 86400000000.0::DOUBLE AS first_lag_days,
            (epoch_us(last_landed_at) - epoch_us(CAST(covered_month + INTERVAL 1 MONTH AS TIMESTAMP)))
              / 86400000000.0::DOUBLE AS last_lag_days
  FROM c
), r AS (
  SELECT source_file, count(*) AS records, max(tpep_pickup_datetime) AS last_pickup
  FROM trip_records GROUP BY source_file
)
SELECT e.file_name, e.covered_month, CAST(e.landings AS BIGINT) AS landings, e.first_landed_at, e.last_landed_at,
       e.first_lag_days, e.last_lag_days, e.first_lag_days > 7 AS late,
       CAST(coalesce(r.records, 0) AS BIGINT) AS records, r.last_pickup,
       (epoch_us(e.first_landed_at) - epoch_us(r.last_pickup)) / 86400000000.0::DOUBLE AS pickup_to_landing_days
FROM e LEFT JOIN r ON e.file_name IS NOT DISTINCT FROM r.source_file
"""

REPAIR_SERVING_TABLES_SQL = f"""
WITH trips AS (SELECT DISTINCT {", ".join(SERVING_TRIP_COLUMNS)} FROM served_trips)
{_ZONE_HOUR_SELECT} FROM trips GROUP BY pickup_date, pu_location_id, pickup_hour
"""

BACKFILL_LANDINGS_SQL = f"""
WITH turns AS (
  SELECT landing_id, file_name, row_number() OVER (ORDER BY landed_at, landing_id) AS turn FROM landed_objects
),
cleaned AS (
  SELECT DISTINCT {CANONICAL_LIST}, source_file FROM ({CANONICAL_TRIPS_SQL}) c WHERE {CLEAN_FILTER_SQL}
),
timed AS (
  SELECT *, date_diff('second', date_trunc('second', pickup_datetime), date_trunc('second', dropoff_datetime)) / 3600.0::DOUBLE AS hours
  FROM cleaned
),
batches AS (
  SELECT t.landing_id, t.turn, c.*, NOT coalesce(hours > 0 AND trip_distance / hours > 200, false) AS fact
  FROM turns t JOIN timed c ON c.source_file = t.file_name
),
credited AS (
  SELECT *, row_number() OVER (PARTITION BY fact, {CANONICAL_LIST} ORDER BY turn) = 1 AS is_new FROM batches
),
counts AS (
  SELECT landing_id, count(*) AS cleaned_rows, count_if(fact) AS fact_rows,
    count(DISTINCT (CAST(pickup_datetime AS DATE), pu_location_id, hour(pickup_datetime))) FILTER (fact) AS zone_hour_rows,
    count(DISTINCT CAST(pickup_datetime AS DATE)) FILTER (fact) AS daily_rows, count_if(fact AND is_new) AS new_trips
  FROM credited GROUP BY landing_id
),
raw_counts AS (SELECT source_file, count(*) AS raw_rows FROM trip_records GROUP BY source_file)
SELECT l.landing_id, l.object_path, d.run_date, coalesce(raw_rows, 0) AS raw_rows, coalesce(cleaned_rows, 0) AS cleaned_rows,
  coalesce(fact_rows, 0) AS fact_rows, coalesce(zone_hour_rows, 0) AS zone_hour_rows, coalesce(daily_rows, 0) AS daily_rows,
  coalesce(new_trips, 0) AS new_trips
FROM landed_objects l JOIN ({RUN_DATE_FROM_PATH_SQL}) d USING (landing_id)
LEFT JOIN counts c USING (landing_id) LEFT JOIN raw_counts r ON r.source_file = l.file_name
"""

_VALID_WITH_FILE_SQL = f"""
SELECT * FROM ({CANONICAL_TRIPS_SQL}) c
WHERE {CLEAN_FILTER_SQL} AND NOT coalesce(trip_distance * 3600 / nullif(date_diff('second', date_trunc('second', pickup_datetime), date_trunc('second', dropoff_datetime)), 0) > 200, false)
"""

SETTLE_CORRECTED_TRIPS_SQL = f"""
WITH landed AS (SELECT file_name, max(landed_at) AS landed_at FROM landed_objects GROUP BY file_name),
versions AS (
  SELECT {CANONICAL_LIST}, max(landed_at) AS landed_at
  FROM ({_VALID_WITH_FILE_SQL}) v LEFT JOIN landed ON source_file = file_name GROUP BY {CANONICAL_LIST}
)
SELECT {", ".join(DUPLICATE_KEYS)}, tip_amount, total_amount, count(*) OVER (PARTITION BY {", ".join(DUPLICATE_KEYS)}) AS versions
FROM versions
QUALIFY row_number() OVER (PARTITION BY {", ".join(DUPLICATE_KEYS)} ORDER BY landed_at DESC NULLS LAST, total_amount DESC, tip_amount DESC NULLS LAST) = 1
"""

DAILY_FIGURES_HISTORY_SQL = f"""
WITH turns AS (SELECT *, row_number() OVER (ORDER BY landed_at, landing_id) AS turn FROM landed_objects),
trips AS (
  SELECT {CANONICAL_LIST}, CAST(pickup_datetime AS DATE) AS pickup_date, min(turn) AS turn
  FROM ({_VALID_WITH_FILE_SQL}) v JOIN turns ON source_file = file_name GROUP BY {CANONICAL_LIST}
),
versions AS (SELECT pickup_date, turn, count(*) AS new_trips FROM trips GROUP BY pickup_date, turn)
SELECT v.pickup_date, row_number() OVER (PARTITION BY v.pickup_date ORDER BY v.turn) AS version, any_value(landing_id) AS landing_id,
  any_value(landed_at) AS landed_at, any_value(new_trips) AS new_trips, count(*) AS total_trips, sum(total_amount) AS total_revenue,
  avg(fare_amount) AS avg_fare, count(DISTINCT pu_location_id) AS active_pickup_zones
FROM versions v JOIN turns USING (turn) JOIN trips t ON t.pickup_date = v.pickup_date AND t.turn <= v.turn
GROUP BY v.pickup_date, v.turn
"""
