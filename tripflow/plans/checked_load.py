"""A trip load that is checked, date by date, in the tables it has filled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.config import CleaningRules, QualityRules, ServingConfig
from tripflow.plans.load import LakeLayout, load_batch, read_trips
from tripflow.quality.gate import ValidationError, gate_report
from tripflow.quality.suite import quality_report
from tripflow.session import new_run_dir
from tripflow.sources.jdbc import serving_tables

_COLUMNS = "suite string, check string, run_date date, observed bigint, status string"


def _suite(report: DataFrame, name: str) -> DataFrame:
    return report.select(F.lit(name).alias("suite"), "check", "run_date", F.col("observed").cast("bigint").alias("observed"), "status")


def load_and_check(spark: SparkSession, raw: DataFrame, lake_root: str, run_date=None, serving: ServingConfig = ServingConfig(),
                   cleaning: CleaningRules = CleaningRules(), rules: QualityRules = QualityRules(),
                   raise_on_fail: bool = False) -> DataFrame:
    """Load a batch, then run the gate on its dates and the quality suite on those that pass.

    The checks read what the load has stored: the tables of the serving database if one is
    configured, else those of the lake. Every check is reported, also after a failure, as
    ``suite`` ('gate' or 'quality'), ``check``, ``run_date``, ``observed`` and ``status``. A
    batch without valid trips gives no rows. With ``raise_on_fail``, a date that fails its gate
    raises ``ValidationError`` once all checks have run.
    """
    days = load_batch(spark, raw, lake_root, run_date, serving, cleaning).touched_dates
    if not days:
        return spark.createDataFrame([], _COLUMNS)
    if serving.enabled:
        tables = serving_tables(spark, serving)
    else:
        layout = LakeLayout(lake_root)
        tables = read_trips(spark, layout), spark.read.parquet(layout.zone_hour), spark.read.parquet(layout.daily)

    # The gate's verdicts decide what the suite reports, so they are stored before it runs.
    root = new_run_dir(spark, "load_checks")
    gate = _suite(gate_report(spark, *tables, days[0], days[-1], rules), "gate")
    gate.where(F.col("run_date").isin(days)).write.parquet(f"{root}/gate")
    gate = spark.read.parquet(f"{root}/gate")
    verdicts = gate.where("check = 'all'")
    quality = _suite(quality_report(spark, *tables, days[0], days[-1], rules), "quality")
    quality.join(verdicts.where("status = 'PASS'").select("run_date"), "run_date", "left_semi").select(*gate.columns).write.parquet(f"{root}/quality")
    failed = verdicts.where("status <> 'PASS'")
    if raise_on_fail and not failed.isEmpty():
        raise ValidationError(f"{failed.count()} of {len(days)} loaded dates failed their gate; all checks are in {root}")
    return gate.unionByName(spark.read.parquet(f"{root}/quality"))
