"""Every job with reference SQL gives the same multiset of rows as DuckDB."""

from functools import partial

import pytest

from datasets import data_dir
from oracle import compare, duck
from tripflow.jobs import raw_trips as R
from tripflow.jobs import served as S
from tripflow.jobs import storage as W

CASES = {
    "read_raw": (R.read_raw, R.READ_RAW_SQL),
    "normalize_columns": (R.normalize_columns, R.NORMALIZE_COLUMNS_SQL),
    "cast_columns": (R.cast_columns, R.CAST_COLUMNS_SQL),
    "filter_required": (R.filter_required, R.FILTER_REQUIRED_SQL),
    "filter_time_order": (R.filter_time_order, R.FILTER_TIME_ORDER_SQL),
    "filter_distance": (R.filter_distance, R.FILTER_DISTANCE_SQL),
    "filter_amounts": (R.filter_amounts, R.FILTER_AMOUNTS_SQL),
    "filter_passengers": (R.filter_passengers, R.FILTER_PASSENGERS_SQL),
    "drop_duplicates": (R.drop_duplicates, R.DROP_DUPLICATES_SQL),
    "clean_trips": (R.clean_trips, R.CLEAN_TRIPS_SQL),
    "rejected_trips": (R.rejected, R.REJECTED_TRIPS_SQL),
    "quarantine_summary": (R.quarantine_summary, R.QUARANTINE_SUMMARY_SQL),
    "quarantine_lineage": (R.quarantine_lineage, R.QUARANTINE_LINEAGE_SQL),
    "route_travel_times": (R.route_travel_times, R.ROUTE_TRAVEL_TIMES_SQL),
    "corrected_trip_copies": (R.corrected_trip_copies, R.CORRECTED_TRIP_COPIES_SQL),
    "delivery_drift": (R.delivery_drift, R.DELIVERY_DRIFT_SQL),
    "trips_under_way": (R.trips_under_way, R.TRIPS_UNDER_WAY_SQL),
    "trip_duration": (R.trip_duration, R.TRIP_DURATION_SQL),
    "trip_speed": (R.trip_speed, R.TRIP_SPEED_SQL),
    "fare_per_mile": (R.fare_per_mile, R.FARE_PER_MILE_SQL),
    "fare_per_minute": (R.fare_per_minute, R.FARE_PER_MINUTE_SQL),
    "tip_pct": (R.tip_pct, R.TIP_PCT_SQL),
    "airport_flag": (R.airport_flag, R.AIRPORT_FLAG_SQL),
    "calendar_parts": (R.calendar_parts, R.CALENDAR_PARTS_SQL),
    "enrich_trips": (R.enrich, R.ENRICH_TRIPS_SQL),
    "serving_projection": (R.serving_trips, R.SERVING_PROJECTION_SQL),
    "zone_hour_from_raw": (R.zone_hour_from_raw, R.ZONE_HOUR_FROM_RAW_SQL),
    "cleaning_retention": (R.retention, R.CLEANING_RETENTION_SQL),
    "run_summary": (R.summary_counts, R.RUN_SUMMARY_SQL),
    "stamp_processing": (R.processing_stamp, R.STAMP_PROCESSING_SQL),
    "check_date_range": (R.date_range, R.CHECK_DATE_RANGE_SQL),
    "check_schema": (R.schema_report, R.CHECK_SCHEMA_SQL),
    "zone_hour_summary": (S.zone_hour_summary, S.ZONE_HOUR_SUMMARY_SQL),
    "unique_destinations": (S.unique_destinations, S.UNIQUE_DESTINATIONS_SQL),
    "airport_trip_counts": (S.airport_trip_counts, S.AIRPORT_TRIP_COUNTS_SQL),
    "table_extent": (S.table_extent, S.TABLE_EXTENT_SQL),
    "load_lag": (S.load_lag, S.LOAD_LAG_SQL),
    "filter_speed": (S.filter_speed, S.FILTER_SPEED_SQL),
    "scope_to_date": (S.scope_to_date, S.SCOPE_TO_DATE_SQL),
    "read_serving": (S.read_serving, S.READ_SERVING_SQL),
    "stamp_run_date": (S.stamp_run_date, S.STAMP_RUN_DATE_SQL),
    "flag_outliers": (S.flag_outliers, S.FLAG_OUTLIERS_SQL),
    "check_strict_positive": (S.check_strict_positive, S.CHECK_STRICT_POSITIVE_SQL),
    "dq_reconcile_totals": (S.dq_reconcile_totals, S.DQ_RECONCILE_TOTALS_SQL),
    "dq_tables_present": (S.dq_tables_present, S.DQ_TABLES_PRESENT_SQL),
    "check_row_count": (S.check_row_count, S.CHECK_ROW_COUNT_SQL),
    "check_critical_nulls": (S.check_critical_nulls, S.CHECK_CRITICAL_NULLS_SQL),
    "check_business_rules": (S.check_business_rules, S.CHECK_BUSINESS_RULES_SQL),
    "check_zone_hour_loaded": (S.check_zone_hour_loaded, S.CHECK_ZONE_HOUR_LOADED_SQL),
    "check_daily_loaded": (S.check_daily_loaded, S.CHECK_DAILY_LOADED_SQL),
    "validate_run": (S.validate_run, S.VALIDATE_RUN_SQL),
    "validate_all_dates": (S.validate_all_dates, S.VALIDATE_ALL_DATES_SQL),
    "dq_time_order": (S.dq_time_order, S.DQ_TIME_ORDER_SQL),
    "dq_fare": (S.dq_fare, S.DQ_FARE_SQL),
    "dq_passengers": (S.dq_passengers, S.DQ_PASSENGERS_SQL),
    "dq_distance": (S.dq_distance, S.DQ_DISTANCE_SQL),
    "dq_total_covers_fare": (S.dq_total_covers_fare, S.DQ_TOTAL_COVERS_FARE_SQL),
    "dq_zone_range": (S.dq_zone_range, S.DQ_ZONE_RANGE_SQL),
    "dq_duration": (S.dq_duration, S.DQ_DURATION_SQL),
    "dq_speed": (S.dq_speed, S.DQ_SPEED_SQL),
    "dq_tip_pct": (S.dq_tip_pct, S.DQ_TIP_PCT_SQL),
    "dq_payment_type": (S.dq_payment_type, S.DQ_PAYMENT_TYPE_SQL),
    "dq_vendor": (S.dq_vendor, S.DQ_VENDOR_SQL),
    "dq_duplicate_trips": (S.dq_duplicate_trips, S.DQ_DUPLICATE_TRIPS_SQL),
    "dq_required_columns": (S.dq_required_columns, S.DQ_REQUIRED_COLUMNS_SQL),
    "dq_group_counts": (S.dq_group_counts, S.DQ_GROUP_COUNTS_SQL),
    "dq_hour_coverage": (S.dq_hour_coverage, S.DQ_HOUR_COVERAGE_SQL),
    "dq_daily_revenue": (S.dq_daily_revenue, S.DQ_DAILY_REVENUE_SQL),
    "dq_derived_ranges": (S.dq_derived_ranges, S.DQ_DERIVED_RANGES_SQL),
    "quality_report": (S.quality_report, S.QUALITY_REPORT_SQL),
    "quality_report_all_dates": (S.quality_report_all_dates, S.QUALITY_REPORT_ALL_DATES_SQL),
    "rule_violation_rows": (S.rule_violation_rows, S.RULE_VIOLATION_ROWS_SQL),
    "served_duplicate_rows": (S.served_duplicate_rows, S.SERVED_DUPLICATE_ROWS_SQL),
    "zone_hour_drift": (S.zone_hour_drift, S.ZONE_HOUR_DRIFT_SQL),
    "stale_summaries": (S.stale_summaries, S.STALE_SUMMARIES_SQL),
    "summary_agreement": (S.summary_agreement, S.SUMMARY_AGREEMENT_SQL),
    "write_partitioned": (W.write_partitioned, W.WRITE_PARTITIONED_SQL),
    "write_processed": (W.write_processed, W.WRITE_PROCESSED_SQL),
    "upsert": (W.upsert, W.UPSERT_SQL),
    "land_raw": (W.land_raw, W.LAND_RAW_SQL),
    "run_date_from_path": (W.run_date_from_path, W.RUN_DATE_FROM_PATH_SQL),
    "raw_manifest": (W.raw_manifest, W.RAW_MANIFEST_SQL),
    "landing_lag": (W.landing_lag, W.LANDING_LAG_SQL),
    "serve_new_trips": (W.serve_new_trips, W.SERVE_NEW_TRIPS_SQL),
    "refresh_serving_summaries": (W.refresh_serving_summaries, W.REFRESH_SERVING_SUMMARIES_SQL),
    "repair_serving_tables": (W.repair_serving_tables, W.REPAIR_SERVING_TABLES_SQL),
    "monthly_trip_load": (W.monthly_trip_load, W.MONTHLY_TRIP_LOAD_SQL),
    "late_trip_summaries": (W.late_trip_summaries, W.LATE_TRIP_SUMMARIES_SQL),
    "backfill_landings": (W.backfill_landings, W.BACKFILL_LANDINGS_SQL),
    "settle_corrected_trips": (W.settle_corrected_trips, W.SETTLE_CORRECTED_TRIPS_SQL),
    "daily_figures_history": (W.daily_figures_history, W.DAILY_FIGURES_HISTORY_SQL),
    # Days of the small tables have few trips; with this minimum some pass the gate.
    "load_and_validate": (partial(W.load_and_validate, min_rows=10), W.LOAD_AND_VALIDATE_SQL.replace("1000 AS threshold", "10 AS threshold")),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    path = data_dir(folder)
    ok, msg = compare(job(spark, path), duck(path), sql)
    assert ok, msg


def test_load_history_order(spark):
    path = data_dir("odd")
    ok, msg = compare(S.load_history(spark, path), duck(path), S.LOAD_HISTORY_SQL, ordered=True)
    assert ok, msg
