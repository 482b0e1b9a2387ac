"""Each check passes on good rows and fails on a row built to break it."""

import datetime as dt

import pytest

from datasets import data_dir
from tripflow.quality import gate as G
from tripflow.quality import suite as Q
from tripflow.quality.rules import ValidationError
from tripflow.quality.tables import check_date_range, check_schema, check_strict_positive, dq_reconcile_totals
from tripflow.sources.raw import read_table

DAY = dt.date(2024, 1, 15)
T0 = dt.datetime(2024, 1, 15, 10, 0)

TRIP_SCHEMA = (
    "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, vendor_id int, passenger_count int, "
    "trip_distance double, pu_location_id int, do_location_id int, payment_type int, fare_amount double, "
    "tip_amount double, total_amount double, trip_duration_minutes double, speed_mph double, fare_per_mile double, "
    "tip_pct double, is_airport_trip boolean, pickup_hour int, pickup_date date, processing_date date"
)
COLS = [c.split()[0] for c in TRIP_SCHEMA.split(", ")]


def trip(**changes):
    base = dict(pickup_datetime=T0, dropoff_datetime=T0 + dt.timedelta(minutes=30), vendor_id=1, passenger_count=1,
                trip_distance=5.0, pu_location_id=161, do_location_id=4, payment_type=1, fare_amount=20.0,
                tip_amount=2.0, total_amount=25.0, trip_duration_minutes=30.0, speed_mph=10.0, fare_per_mile=4.0,
                tip_pct=10.0, is_airport_trip=False, pickup_hour=10, pickup_date=DAY, processing_date=DAY)
    base.update(changes)
    return tuple(base[c] for c in COLS)


def trips(spark, rows):
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def by_check(df):
    return {r["check"]: r.asDict() for r in df.collect()}


BREAKERS = {
    "dq_time_order": dict(dropoff_datetime=T0),
    "dq_fare": dict(fare_amount=-1.0),
    "dq_passengers": dict(passenger_count=7),
    "dq_distance": dict(trip_distance=-0.5),
    "dq_total_covers_fare": dict(total_amount=10.0),
    "dq_zone_range": dict(do_location_id=266),
    "dq_duration": dict(trip_duration_minutes=0.0),
    "dq_speed": dict(speed_mph=250.0),
    "dq_tip_pct": dict(tip_pct=-3.0),
    "dq_payment_type": dict(payment_type=0),
    "dq_vendor": dict(vendor_id=6),
}


@pytest.mark.parametrize("rule", sorted(BREAKERS))
def test_row_rule_fails_on_breaking_row(spark, rule):
    df = trips(spark, [trip(), trip(**BREAKERS[rule]), trip(**{**BREAKERS[rule], "pickup_datetime": T0 - dt.timedelta(days=2)})])
    (row,) = Q.row_rule_report(spark, df, [rule], DAY).collect()
    assert (row["observed"], row["status"]) == (1, "FAIL")
    (ok,) = Q.row_rule_report(spark, trips(spark, [trip()]), [rule], DAY).collect()
    assert (ok["observed"], ok["status"]) == (0, "PASS")


def test_null_values_are_not_violations(spark):
    df = trips(spark, [trip(fare_amount=None, passenger_count=None, do_location_id=None, vendor_id=None)])
    report = by_check(Q.row_rule_report(spark, df, ["dq_fare", "dq_passengers", "dq_zone_range", "dq_vendor"], DAY))
    assert all(r["observed"] == 0 for r in report.values())


def test_duplicates_counted_as_groups(spark):
    rows = [trip(), trip(tip_amount=9.0), trip(), trip(fare_amount=21.0)]
    (row,) = Q.duplicate_report(spark, trips(spark, rows), DAY).collect()
    assert (row["observed"], row["status"]) == (1, "FAIL")


def test_required_columns_pickup_counted_over_whole_table(spark):
    rows = [trip(), trip(pickup_datetime=None, pickup_date=None), trip(total_amount=None)]
    report = by_check(Q.required_columns_report(spark, trips(spark, rows), DAY))
    assert report["dq_required_columns.pickup_datetime"]["observed"] == 1
    assert report["dq_required_columns.total_amount"]["status"] == "FAIL"
    assert report["dq_required_columns.fare_amount"]["status"] == "PASS"


def test_empty_date_behaviour(spark):
    t = trips(spark, [trip()])
    zh = spark.createDataFrame([(DAY, 161, 10, 1)], "pickup_date date, pu_location_id int, pickup_hour int, trip_count bigint")
    daily = spark.createDataFrame([(DAY, 10, 100.0, "2024-01-15")],
                                  "pickup_date date, total_trips bigint, total_revenue double, metric_date string")
    empty_day = dt.date(2024, 1, 20)
    gate = by_check(G.gate_report(spark, t, zh, daily, empty_day))
    for name in ("row_count", "zone_hour_loaded", "daily_loaded", "all"):
        assert gate[name]["status"] == "FAIL"
    assert gate["distance_negative"]["observed"] == 0 and gate["distance_negative"]["status"] == "PASS"
    suite = by_check(Q.quality_report(spark, t, zh, daily, empty_day))
    assert suite["dq_hour_coverage"]["status"] == "FAIL"
    assert suite["dq_daily_revenue"]["status"] == "SKIP"
    assert all(suite[n]["observed"] == 0 for n in Q.SUITE_ROW_RULES)
    assert len(suite) == 19


def test_gate_thresholds_and_raise(spark):
    t = trips(spark, [trip()] * 3)
    zh = spark.createDataFrame([(DAY, 161, 10, 3)], "pickup_date date, pu_location_id int, pickup_hour int, trip_count bigint")
    daily = spark.createDataFrame([(DAY, 3, 75.0, "2024-01-15")],
                                  "pickup_date date, total_trips bigint, total_revenue double, metric_date string")
    ok = by_check(G.gate_report(spark, t, zh, daily, DAY, rules=G.QualityRules(min_rows=3)))
    assert ok["all"]["status"] == "PASS" and ok["row_count"]["observed"] == 3
    failing = by_check(G.gate_report(spark, t, zh, daily, DAY))
    assert failing["row_count"]["status"] == "FAIL" and failing["all"]["observed"] == 1
    with pytest.raises(ValidationError):
        G.validate_run(spark, t, zh, daily, DAY, raise_on_fail=True)


def test_critical_nulls_every_column_reported(spark):
    rows = [trip(trip_distance=None), trip(trip_distance=None), trip(pickup_date=None)]
    report = by_check(G.check_critical_nulls(spark, trips(spark, rows), DAY))
    assert len(report) == 6
    assert report["null_trip_distance"]["observed"] == 2 and report["null_pickup_date"]["observed"] == 1


def test_daily_revenue_tests_every_stamped_row(spark):
    daily = spark.createDataFrame(
        [(DAY, 5.0, "2024-01-15"), (DAY, -1.0, "2024-01-15"), (DAY, None, "2024-01-15"), (DAY, -9.0, "2024-01-16")],
        "pickup_date date, total_revenue double, metric_date string")
    (row,) = Q.daily_revenue_report(spark, daily, DAY).collect()
    assert (row["observed"], row["status"]) == (2, "FAIL")


def test_hour_coverage_and_group_counts(spark):
    zh = spark.createDataFrame([(DAY, 1, h, 1 if h else 0) for h in range(12)],
                               "pickup_date date, pu_location_id int, pickup_hour int, trip_count bigint")
    report = by_check(Q.zone_hour_report(spark, zh, DAY))
    assert report["dq_hour_coverage"]["observed"] == 12 and report["dq_hour_coverage"]["status"] == "PASS"
    assert report["dq_group_counts"]["status"] == "FAIL"


def test_rule_violation_rows_lists_rules_in_order(spark):
    rows = [trip(), trip(fare_amount=-1.0, vendor_id=6, total_amount=-5.0)]
    (row,) = Q.rule_violation_rows(trips(spark, rows), DAY).collect()
    assert row["violations"] == ["dq_fare", "dq_total_covers_fare", "dq_vendor"]


def test_strict_positive_and_reconcile(spark):
    t = trips(spark, [trip(trip_distance=0.0), trip(), trip(pickup_date=dt.date(2024, 1, 16))])
    report = by_check(check_strict_positive(t))
    assert report["distance_positive"]["observed"] == 1 and report["fare_positive"]["status"] == "PASS"
    daily = spark.createDataFrame([(DAY, 9, "2024-01-02"), (DAY, 2, "2024-01-03"), (dt.date(2024, 1, 17), 1, "x")],
                                  "pickup_date date, total_trips bigint, metric_date string")
    rec = {r["pickup_date"]: (r["trip_rows"], r["daily_total"], r["status"]) for r in dq_reconcile_totals(t, daily).collect()}
    assert rec == {DAY: (2, 2, "PASS"), dt.date(2024, 1, 16): (1, 0, "FAIL"), dt.date(2024, 1, 17): (0, 1, "FAIL")}


def test_schema_report(spark):
    raw = read_table(spark, data_dir("odd"), "trip_records")
    report = {r["column_name"]: r for r in check_schema(spark, raw).collect()}
    assert report["payment_type"]["issue"] == "mistyped" and report["source_file"]["issue"] == "extra"
    assert report["tpep_pickup_datetime"]["issue"] == "ok"
    missing = check_schema(spark, raw.drop("extra"))
    assert {r["column_name"]: r["issue"] for r in missing.collect()}["extra"] == "missing"
    nan = spark.createDataFrame([(float("nan"),), (2.5,), (None,)], "passenger_count double")
    got = {r["column_name"]: r["uncastable"] for r in check_schema(spark, nan).collect()}
    assert got["passenger_count"] == 1


def test_date_range_by_file(spark):
    rows = [("cab_trips_2024-02_1.parquet", dt.datetime(2024, 2, 3)), ("cab_trips_2024-02_1.parquet", dt.datetime(2024, 1, 31, 23)),
            ("cab_trips_export_1.parquet", dt.datetime(2024, 3, 30)), ("cab_trips_2024-02_1.parquet", None)]
    df = spark.createDataFrame(rows, "source_file string, tpep_pickup_datetime timestamp_ntz")
    got = {r["source_file"]: (r["range_start"], r["observed"], r["status"]) for r in check_date_range(df).collect()}
    assert got["cab_trips_2024-02_1.parquet"] == (dt.datetime(2024, 2, 1), 1, "FAIL")
    assert got["cab_trips_export_1.parquet"] == (dt.datetime(2024, 1, 1), 1, "FAIL")


def test_approximate_measures_within_tolerance(spark):
    from tripflow.jobs import served as S

    path = data_dir("sf0.01")
    approx = {r[0]: r[1] for r in S.active_pickup_zones(spark, path).collect()}
    exact = {r[0]: r[1] for r in read_table(spark, path, "served_trips").groupBy("pickup_date")
             .agg(__import__("pyspark.sql.functions", fromlist=["F"]).count_distinct("pu_location_id")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.15 * exact[k] for k in exact)


def test_business_rules_fail(spark):
    rows = [trip(), trip(trip_distance=-1.0), trip(fare_amount=-2.0), trip(passenger_count=0), trip(passenger_count=None)]
    report = by_check(G.check_business_rules(spark, trips(spark, rows), DAY))
    assert {k: (v["observed"], v["status"]) for k, v in report.items()} == {
        "distance_negative": (1, "FAIL"), "fare_negative": (1, "FAIL"), "passengers_out_of_range": (1, "FAIL")}


def test_derived_ranges_fail(spark):
    rows = [trip(), trip(pickup_hour=24), trip(speed_mph=0.0), trip(fare_per_mile=-1.0), trip(speed_mph=None)]
    report = by_check(Q.derived_ranges_report(spark, trips(spark, rows), DAY))
    assert all(v["observed"] == 1 and v["status"] == "FAIL" for v in report.values()) and len(report) == 3


def test_tables_present_fails_when_missing_or_empty(spark, scratch):
    from tripflow.quality.tables import dq_tables_present

    empty = f"{scratch}/empty_trips"
    trips(spark, []).write.parquet(empty)
    zh = f"{scratch}/zh"
    spark.createDataFrame([(DAY,)], "pickup_date date").write.parquet(zh)
    report = {r["table_name"]: r for r in dq_tables_present(
        spark, {"served_trips": empty, "served_zone_hour": zh, "served_daily": f"{scratch}/absent"}).collect()}
    assert report["served_trips"]["present"] and report["served_trips"]["status"] == "FAIL"
    assert report["served_zone_hour"]["status"] == "PASS"
    assert not report["served_daily"]["present"] and report["served_daily"]["row_count"] is None


def test_corrected_copies_counts_versions_per_date(spark):
    from fixtures import D, raw_frame, raw_row
    from tripflow.operators.cleaning import clean_trips
    from tripflow.quality.tables import corrected_copies

    # Made-up trips: one delivered in three versions (two whole-row copies of
    # one version), one plain trip, and one trip in two versions on the next
    # day whose rate code is NULL in both.
    later = {"tpep_pickup_datetime": D(2024, 1, 16, 10, 0), "tpep_dropoff_datetime": D(2024, 1, 16, 13, 0)}
    rows = [
        raw_row(), raw_row(), raw_row(tip_amount=6.0, total_amount=71.0), raw_row(tip_amount=7.0, total_amount=72.0),
        raw_row(PULocationID=100),
        raw_row(RatecodeID=None, **later), raw_row(RatecodeID=None, tip_amount=0.0, total_amount=65.0, **later),
    ]
    got = {r["pickup_date"]: r for r in corrected_copies(clean_trips(raw_frame(spark, rows))).collect()}
    first, second = got[dt.date(2024, 1, 15)], got[dt.date(2024, 1, 16)]
    assert (first["trip_rows"], first["trips"], first["corrected_trips"], first["extra_versions"]) == (4, 2, 1, 2)
    assert (second["trip_rows"], second["trips"], second["corrected_trips"], second["extra_versions"]) == (2, 1, 1, 1)
    assert first["status"] == "FAIL" and second["status"] == "FAIL"
    clean = corrected_copies(clean_trips(raw_frame(spark, rows[:1] + rows[4:5]))).collect()
    assert [(r["corrected_trips"], r["status"]) for r in clean] == [(0, "PASS")]


def test_load_lag_per_processing_date(spark):
    from tripflow.operators.summaries import load_lag

    d = dt.date
    # Made-up loads: a monthly batch with one row from the month before and one
    # without a pickup date, and a batch loaded the day after its month ended.
    rows = [(d(2024, 2, 1), d(2024, 1, 31)), (d(2024, 2, 1), d(2024, 1, 5)), (d(2024, 2, 1), d(2023, 12, 20)),
            (d(2024, 2, 1), None), (d(2024, 1, 1), d(2023, 12, 31))]
    trips = spark.createDataFrame(rows, "processing_date date, pickup_date date")
    got = {r["processing_date"]: r for r in load_lag(trips).collect()}
    feb, jan = got[d(2024, 2, 1)], got[d(2024, 1, 1)]
    assert (feb["trip_rows"], feb["earliest_pickup_date"], feb["latest_pickup_date"]) == (4, d(2023, 12, 20), d(2024, 1, 31))
    assert (feb["max_days_after_month_end"], feb["late_rows"]) == (32, 1)
    assert (jan["trip_rows"], jan["max_days_after_month_end"], jan["late_rows"]) == (1, 1, 0)


def test_date_range_reads_month_numbers(spark):
    from fixtures import D, raw_frame, raw_row

    rows = [raw_row(source_file="cab_trips_2024-2_x.parquet", tpep_pickup_datetime=D(2024, 2, 10)),
            raw_row(source_file="cab_trips_2024-13_y.parquet", tpep_pickup_datetime=D(2024, 2, 10)),
            raw_row(source_file="cab_trips_2024-12_z.parquet", tpep_pickup_datetime=D(2025, 1, 1))]
    got = {r["source_file"]: (r["range_start"], r["range_end"], r["observed"])
           for r in check_date_range(raw_frame(spark, rows)).collect()}
    assert got == {
        "cab_trips_2024-2_x.parquet": (D(2024, 2, 1), D(2024, 3, 1), 0),
        "cab_trips_2024-13_y.parquet": (D(2024, 1, 1), D(2024, 2, 1), 1),  # no such month: January 2024
        "cab_trips_2024-12_z.parquet": (D(2024, 12, 1), D(2025, 1, 1), 1),
    }


def test_stale_summaries_count_rows_loaded_after_the_last_run(spark):
    from tripflow.quality.tables import stale_summaries

    d = dt.date
    # Made-up loads: 2024-01-10 was summarised on 2024-02-01, then two rows came
    # on 2024-02-20; 2024-01-11 has no summary rows; 2024-01-12 is up to date.
    trips = spark.createDataFrame(
        [(d(2024, 1, 10), d(2024, 2, 1))] * 3 + [(d(2024, 1, 10), d(2024, 2, 20))] * 2
        + [(d(2024, 1, 11), d(2024, 2, 1)), (d(2024, 1, 12), d(2024, 2, 1)), (None, d(2024, 2, 1))],
        "pickup_date date, processing_date date")
    zone_hour = spark.createDataFrame([(d(2024, 1, 10), "2024-02-01"), (d(2024, 1, 12), "2024-02-01")],
                                      "pickup_date date, report_date string")
    daily = spark.createDataFrame([(d(2024, 1, 10), d(2024, 2, 25)), (d(2024, 1, 12), d(2024, 2, 1))],
                                  "pickup_date date, metric_date date")
    got = {r["pickup_date"]: r for r in stale_summaries(trips, zone_hour, daily).collect()}
    assert set(got) == {d(2024, 1, 10), d(2024, 1, 11), d(2024, 1, 12)}
    a, b, c = got[d(2024, 1, 10)], got[d(2024, 1, 11)], got[d(2024, 1, 12)]
    assert (a["trip_rows"], a["latest_trip_load"], a["rows_after_zone_hour"], a["rows_after_daily"]) == (5, d(2024, 2, 20), 2, 0)
    assert (b["zone_hour_stamp"], b["rows_after_zone_hour"], b["rows_after_daily"], b["status"]) == (None, 1, 1, "FAIL")
    assert (c["rows_after_zone_hour"], c["rows_after_daily"], c["status"]) == (0, 0, "PASS")
    assert a["status"] == "FAIL"


def test_summary_agreement_uses_latest_runs(spark):
    from tripflow.quality.tables import summary_agreement

    d = dt.date
    # Made-up summaries: 2024-01-10 was summarised twice (the later run counts);
    # its daily row of the later run is stored twice; 2024-01-11 is only daily.
    zone_hour = spark.createDataFrame([
        (d(2024, 1, 10), 161, 8, 5, "2024-02-01"), (d(2024, 1, 10), 161, 8, 6, "2024-02-03"),
        (d(2024, 1, 10), 4, 9, 4, "2024-02-03"),
    ], "pickup_date date, pu_location_id int, pickup_hour int, trip_count bigint, report_date string")
    daily = spark.createDataFrame([
        (d(2024, 1, 10), 9, "2024-02-01"), (d(2024, 1, 10), 5, "2024-02-03"), (d(2024, 1, 10), 5, "2024-02-03"),
        (d(2024, 1, 11), 3, "2024-02-03"),
    ], "pickup_date date, total_trips bigint, metric_date string")
    got = {r["pickup_date"]: r for r in summary_agreement(zone_hour, daily).collect()}
    a, b = got[d(2024, 1, 10)], got[d(2024, 1, 11)]
    assert (a["zone_hour_groups"], a["zone_hour_trips"], a["daily_trips"], a["difference"], a["status"]) == (2, 10, 10, 0, "PASS")
    assert (b["zone_hour_groups"], b["zone_hour_trips"], b["daily_trips"], b["difference"], b["status"]) == (0, 0, 3, 3, "FAIL")
