"""JDBC round trips on embedded Derby, landing layout and run dates from paths."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from datasets import data_dir
from fixtures import raw_frame, raw_row
from tripflow.functions.dates import month_of_file
from tripflow.sources import landing as L
from tripflow.schema import RAW_SCHEMA
from tripflow.sources.raw import read_raw, read_table


@pytest.mark.parametrize("name,expected", [
    ("yellow_tripdata_2024-01.parquet", ("2024", "01", False)),
    ("test.parquet", ("2024", "01", True)),
    ("cab_trips_export_000.parquet", ("2024", "01", True)),
    ("cab_trips_2023-11_000-03.parquet", ("2023", "11", False)),
])
def test_month_of_file(spark, name, expected):
    y, m, fb = month_of_file(F.lit(name))
    assert tuple(spark.range(1).select(y, m, fb).first()) == expected


def test_run_date_from_path(spark):
    rows = [(1, "taxi-landing/2024/01/15/file.parquet", None), (2, "taxi-landing/2024/01/01/f.parquet", " 2024-02-03 "),
            (3, "taxi-landing/2024/01/01/f.parquet", "02/03/2024"), (4, "f.parquet", ""), (5, "x/2024/02/30/f.parquet", None)]
    df = spark.createDataFrame(rows, "landing_id bigint, object_path string, run_date_param string")
    got = {r["landing_id"]: (r["run_date"], r["source"]) for r in L.run_date_from_path(df, "2024-01-01").collect()}
    assert got == {1: (dt.date(2024, 1, 15), "path"), 2: (dt.date(2024, 2, 3), "param"),
                   3: (dt.date(2024, 1, 1), "path"), 4: (dt.date(2024, 1, 1), "fallback"),
                   5: (dt.date(2024, 1, 1), "fallback")}


def test_landing_twice_stores_same_records(spark, scratch):
    rows = [raw_row(), raw_row(), raw_row(source_file="test.parquet")]
    raw = raw_frame(spark, rows)
    L.land_raw(raw, scratch)
    L.land_raw(raw.where(F.col("source_file") == "test.parquet"), scratch)
    got = {r["source_file"]: (r["landing_year"], r["landing_month"], r["fallback"], r["records"])
           for r in L.landed_files(spark, scratch).collect()}
    assert got == {"cab_trips_2024-01_000-00.parquet": ("2024", "01", False, 2), "test.parquet": ("2024", "01", True, 1)}


def test_landing_keeps_folder_values_as_written(spark, scratch):
    names = ["cab_trips_2024-1_a.parquet", "cab_trips_2024-001_b.parquet", "cab_trips_ab-cd_c.parquet", "123"]
    raw = raw_frame(spark, [raw_row(source_file=n) for n in names])
    L.land_raw(raw, scratch)
    got = {r["source_file"]: (r["landing_year"], r["landing_month"], r["landing_day"], r["fallback"])
           for r in L.landed_files(spark, scratch).collect()}
    assert got == {
        "cab_trips_2024-1_a.parquet": ("2024", "1", "01", False),
        "cab_trips_2024-001_b.parquet": ("2024", "001", "01", False),
        "cab_trips_ab-cd_c.parquet": ("ab", "cd", "01", False),
        "123": ("2024", "01", "01", True),
    }
    assert {r["records"] for r in L.landed_files(spark, scratch).collect()} == {1}


def test_manifest_requires_files(spark):
    landings = read_table(spark, data_dir("odd"), "landed_objects")
    raw = read_table(spark, data_dir("odd"), "trip_records")
    with pytest.raises(FileNotFoundError):
        L.raw_manifest(landings, raw, "nowhere/")
    assert L.raw_manifest(landings, raw).count() > 0


def test_empty_month_and_missing_file_names(spark, scratch):
    L.land_raw(raw_frame(spark, [raw_row(source_file="cab_trips_2024-_x.parquet")]), scratch)
    (landed,) = L.landed_files(spark, scratch).collect()
    assert (landed["landing_year"], landed["landing_month"], landed["fallback"]) == ("2024", "", False)
    with pytest.raises(Exception, match="no file name"):
        L.land_raw(raw_frame(spark, [raw_row(source_file=None)]), scratch)


@pytest.mark.parametrize("whole", ["int", "bigint"])
def test_delivered_files_may_differ_in_types_names_and_columns(spark, scratch, whole):
    delivered = raw_frame(spark, [raw_row()]).drop("source_file", "congestion_surcharge")
    delivered = delivered.withColumns({c: F.col(c).cast(whole) for c in ("VendorID", "PULocationID", "passenger_count")})
    delivered.withColumnRenamed("Airport_fee", "airport_fee").write.parquet(f"{scratch}/jan")
    delivered.withColumn("VendorID", F.lit(2)).write.parquet(f"{scratch}/feb")
    rows = read_raw(spark, [f"{scratch}/jan", f"{scratch}/feb"])
    assert [(f.name, f.dataType) for f in rows.schema] == [(f.name, f.dataType) for f in RAW_SCHEMA]
    got = sorted(rows.collect(), key=lambda r: r["VendorID"])
    assert [(r["VendorID"], r["PULocationID"], r["passenger_count"], r["congestion_surcharge"], r["Airport_fee"]) for r in got] == [
        (1, 161, 1.0, None, 0.0), (2, 161, 1.0, None, 0.0)]
    L.land_raw(rows, f"{scratch}/landing")
    assert len({r["source_file"] for r in L.landed_files(spark, f"{scratch}/landing").collect()}) == 2
