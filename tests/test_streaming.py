"""Incremental intake of landed files: exactly once, across restarts."""

from pyspark.sql import functions as F

from fixtures import D, raw_frame, raw_row
from tripflow.sources.landing import land_raw
from tripflow.streaming import landed as S


def test_ingest_restarts_and_relanding(spark, scratch):
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    a = [raw_row(source_file="cab_trips_2024-01_a.parquet")] * 2
    b = [raw_row(source_file="cab_trips_2024-02_b.parquet", fare_amount=7.0)]
    land_raw(raw_frame(spark, a), landing)
    S.ingest_new_files(spark, landing, sink, ckpt)
    assert S.read_ingested(spark, sink).count() == 2
    S.ingest_new_files(spark, landing, sink, ckpt)  # restart, nothing new
    assert S.read_ingested(spark, sink).count() == 2
    land_raw(raw_frame(spark, b), landing)
    land_raw(raw_frame(spark, a), landing)  # the same file landed again
    S.ingest_new_files(spark, landing, sink, ckpt)
    got = S.read_ingested(spark, sink)
    assert got.count() == 3
    paths = {r[0] for r in got.select("landing_path").distinct().collect()}
    assert paths == {"taxi-landing/2024/01/01/cab_trips_2024-01_a.parquet", "taxi-landing/2024/02/01/cab_trips_2024-02_b.parquet"}


def test_summary_stream_counts_repeats_once(spark, scratch):
    landing, lake, ckpt = f"{scratch}/landing", f"{scratch}/lake", f"{scratch}/ckpt"
    first = [raw_row(source_file="cab_trips_2024-01_a.parquet")]
    later = [raw_row(source_file="cab_trips_2024-02_b.parquet"),
             raw_row(source_file="cab_trips_2024-02_b.parquet", tpep_pickup_datetime=D(2024, 1, 15, 10, 5))]
    land_raw(raw_frame(spark, first), landing)
    S.maintain_zone_hour_summary(spark, landing, lake, ckpt, "2024-04-10")
    land_raw(raw_frame(spark, later), landing)
    S.maintain_zone_hour_summary(spark, landing, lake, ckpt, "2024-04-10")
    S.maintain_zone_hour_summary(spark, landing, lake, ckpt, "2024-04-10")
    (row,) = S.read_zone_hour(spark, lake).where(F.col("pickup_hour") == 10).collect()
    assert row["trip_count"] == 2


def test_summary_stream_in_many_batches_equals_one_load(spark, scratch):
    from oracle import normalize_rows
    from tripflow.plans.load import LakeLayout, load_batch

    files = [f"cab_trips_2024-01_{i}.parquet" for i in range(3)]
    rows = [raw_row(source_file=f, tpep_pickup_datetime=D(2024, 1, 15, 10, i), tpep_dropoff_datetime=D(2024, 1, 15, 12))
            for i, f in enumerate(files)]
    rows.append(raw_row(source_file=files[2], tpep_pickup_datetime=D(2024, 1, 15, 10, 0),
                        tpep_dropoff_datetime=D(2024, 1, 15, 12)))  # repeats a trip of the first file
    raw = raw_frame(spark, rows)
    landing, lake, ckpt, whole = (f"{scratch}/{n}" for n in ("landing", "lake", "ckpt", "whole"))
    land_raw(raw, landing)
    S.maintain_zone_hour_summary(spark, landing, lake, ckpt, "2024-04-10", max_files=1)
    load_batch(spark, raw, whole, "2024-04-10")
    streamed = S.read_zone_hour(spark, lake)
    expected = spark.read.parquet(LakeLayout(whole).zone_hour).select(*streamed.columns)
    assert normalize_rows(streamed.collect()) == normalize_rows(expected.collect())
    (row,) = streamed.collect()
    assert row["trip_count"] == 3


def test_a_landing_may_span_batches(spark, scratch):
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    rows = [raw_row(source_file="cab_trips_2024-01_a.parquet", fare_amount=float(i)) for i in range(4)]
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "1")
    try:
        land_raw(raw_frame(spark, rows), landing)
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    S.ingest_new_files(spark, landing, sink, ckpt, max_files=1)
    assert S.read_ingested(spark, sink).count() == 4
    land_raw(raw_frame(spark, rows), landing)  # landed again, in other files
    S.ingest_new_files(spark, landing, sink, ckpt, max_files=1)
    assert S.read_ingested(spark, sink).count() == 4
