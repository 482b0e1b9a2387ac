"""Command line: load a batch, run the gate or the quality suite.

    python -m tripflow load --raw RAW_PATH --lake LAKE_ROOT --run-date 2024-02-01
    python -m tripflow validate --lake LAKE_ROOT --run-date 2024-01-15
    python -m tripflow quality --lake LAKE_ROOT --run-date 2024-01-15
    python -m tripflow quarantine --raw RAW_PATH --out QUARANTINE_PATH

On a cluster, ship the package with ``--py-files`` and submit this file with
``spark-submit`` and the same arguments.

Serving tables are loaded when ``spark.tripflow.serving.url`` (and ``.user``,
``.password``, ``.driver``) are set on the session, e.g. with ``--conf``.
``validate`` and ``quality`` exit with status 1 when any check fails. With
``--serving`` instead of ``--lake`` they check the serving database itself.
``quarantine`` replaces the table at ``--out`` with the rows cleaning removes
(one folder per reason) and prints the rejected rows per delivered file and reason.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tripflow.config import QualityRules
from tripflow.operators.rejects import rejected_trips, rejections_by_file
from tripflow.plans.load import LakeLayout, load_batch, read_trips
from tripflow.quality.gate import gate_report
from tripflow.quality.suite import quality_report
from tripflow.sources.jdbc import serving_tables
from tripflow.sources.lake import write_quarantine
from tripflow.sources.landing import land_raw
from tripflow.sources.raw import read_raw
from tripflow.sources.serving_conf import serving_from_conf
from tripflow.streaming.landed import ingest_new_files


def _tables(spark: SparkSession, lake: str):
    layout = LakeLayout(lake)
    return read_trips(spark, layout), spark.read.parquet(layout.zone_hour), spark.read.parquet(layout.daily)


def _report(df, failed_status: str = "FAIL") -> int:
    rows = df.orderBy("run_date", "check").collect()
    for r in rows:
        print(json.dumps({k: str(v) if v is not None else None for k, v in r.asDict().items()}))
    return 1 if any(r["status"] == failed_status for r in rows) else 0


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="tripflow")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("load", help="clean, enrich, store and summarise one batch of raw trip files")
    p.add_argument("--raw", required=True)
    p.add_argument("--lake", required=True)
    p.add_argument("--run-date")
    for name in ("validate", "quality"):
        q = sub.add_parser(name)
        where = q.add_mutually_exclusive_group(required=True)
        where.add_argument("--lake", help="check the lake tables")
        where.add_argument("--serving", action="store_true", help="check the tables of the configured serving database")
        q.add_argument("--run-date", required=True)
        q.add_argument("--end-date")
        q.add_argument("--min-rows", type=int, default=QualityRules().min_rows)
    p = sub.add_parser("quarantine", help="store the raw rows cleaning removes, with their reasons")
    p.add_argument("--raw", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("land", help="file delivered raw files under landing folders")
    p.add_argument("--raw", required=True)
    p.add_argument("--landing", required=True)
    p = sub.add_parser("ingest", help="take in newly landed files once, then stop")
    p.add_argument("--landing", required=True)
    p.add_argument("--sink", required=True)
    p.add_argument("--checkpoint", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tripflow-{args.command}").getOrCreate()
    if args.command == "load":
        result = load_batch(spark, read_raw(spark, args.raw), args.lake, args.run_date, serving_from_conf(spark))
        print(json.dumps({"run_date": str(result.run_date), "served": result.served, **result.counts}))
        return 0
    if args.command in ("validate", "quality"):
        serving = serving_from_conf(spark)
        if args.serving and not serving.enabled:
            parser.error("--serving needs spark.tripflow.serving.url")
        trips, zone_hour, daily = serving_tables(spark, serving) if args.serving else _tables(spark, args.lake)
        rules = QualityRules(min_rows=args.min_rows)
        end = args.end_date or args.run_date
        if args.command == "validate":
            report = gate_report(spark, trips, zone_hour, daily, args.run_date, end, rules)
            return _report(report.where(F.col("check") != "all"))
        return _report(quality_report(spark, trips, zone_hour, daily, args.run_date, end, rules))
    if args.command == "quarantine":
        raw = read_raw(spark, args.raw)
        write_quarantine(rejected_trips(raw), args.out)
        # One row per delivered file and reason: a small report.
        for r in rejections_by_file(raw).orderBy("source_file", "reason").collect():
            print(json.dumps(r.asDict()))
        return 0
    if args.command == "land":
        land_raw(read_raw(spark, args.raw), args.landing)
        return 0
    ingest_new_files(spark, args.landing, args.sink, args.checkpoint)
    return 0


if __name__ == "__main__":
    sys.exit(main())
