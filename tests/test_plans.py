"""Physical plans: filters reach the scan, partitions are pruned, no Python UDFs."""

import pytest
from pyspark.sql import functions as F

from datasets import data_dir
from test_oracle import CASES
from tripflow.jobs import raw_trips as R
from tripflow.jobs import served as S
from tripflow.operators.cleaning import clean_trips
from tripflow.operators.enrich import enrich_trips
from tripflow.operators.rejects import rejected_with_file
from tripflow.plans.load import LakeLayout, load_batch, stored_trips_for


def plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_cleaning_filters_reach_the_scan(spark):
    p = plan(R.clean_trips(spark, data_dir("sf0.001")))
    for pushed in ("IsNotNull(tpep_pickup_datetime)", "GreaterThanOrEqual(trip_distance,0.0)",
                   "LessThanOrEqual(fare_amount,1000.0)", "GreaterThanOrEqual(total_amount,0.0)"):
        assert pushed in p


def test_day_scope_reaches_the_scan(spark):
    p = plan(S.scope_to_date(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(pickup_datetime,2024-01-15T00:00)" in p
    assert "LessThan(pickup_datetime,2024-01-16T00:00)" in p


def test_gate_scope_reaches_the_scan(spark):
    p = plan(S.check_business_rules(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(pickup_date,2024-01-15)" in p


def test_projection_is_pruned(spark):
    p = plan(S.airport_trip_counts(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<is_airport_trip:boolean,pickup_date:date>" in p


def test_trips_lake_is_pruned_by_partition(spark, scratch):
    raw = spark.read.parquet(data_dir("sf0.001") + "/trip_records.parquet")
    result = load_batch(spark, raw, scratch, "2024-04-10")
    day = result.touched_dates[0]
    df = stored_trips_for(spark, LakeLayout(scratch), [day])
    p = plan(df)
    line = next(x for x in p.splitlines() if x.startswith("PartitionFilters:"))
    assert "pickup_year" in line and "pickup_day" in line
    fact = enrich_trips(clean_trips(raw))
    assert df.count() == fact.where(F.col("pickup_date") == day).count()


@pytest.mark.parametrize("name", sorted(CASES))
def test_no_python_udf(spark, name):
    job, _ = CASES[name]
    p = plan(job(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p


# Jobs that read a table twice, and why: raw row counts read only file metadata;
# the approximate fences need one pass for the fences and one to count against
# them; the suite's duplicate rule needs its own shuffle on five keys; the upsert
# reads both sides twice (left outer join plus anti-join) so a hot target key can
# be split by adaptive execution.
SECOND_READ = {
    "cleaning_retention": {"trip_records": 2},
    "run_summary": {"trip_records": 2},
    "fare_outlier_fences_approx": {"served_trips": 2},
    "quality_report": {"served_trips": 2},
    "quality_report_all_dates": {"served_trips": 2},
    "upsert": {"served_trips": 2, "served_zone_hour": 2},
}
TABLES = ("trip_records", "landed_objects", "served_trips", "served_zone_hour", "served_daily")


@pytest.mark.parametrize("name", sorted(CASES))
def test_each_table_is_read_once(spark, name):
    job, _ = CASES[name]
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        # Without adaptive execution, shared exchanges appear as reused in the plan.
        p = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    allowed = SECOND_READ.get(name, {})
    for table in TABLES:
        assert p.count(f"/{table}.parquet]") <= allowed.get(table, 1), table


def test_zone_hour_summary_moves_one_row_per_group(spark):
    p = plan(S.zone_hour_summary(spark, data_dir("sf0.001")))
    assert p.count("- Exchange (") == 1
    assert "Expand" not in p


def test_rejected_rows_are_moved_once_and_not_held_before(spark):
    p = plan(rejected_with_file(R.read_raw(spark, data_dir("sf0.001"))))
    assert p.count("- Exchange (") == 1
    assert "Aggregate" not in p


def test_rejections_are_counted_after_one_move_of_the_rows(spark):
    p = plan(R.quarantine_summary(spark, data_dir("sf0.001")))
    assert p.count("- Exchange (") == 2  # the rows, then the sums of each file
