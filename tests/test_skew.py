"""Hot keys: one group of identical rows and one pickup zone holding a large share."""

from pyspark.sql import functions as F

from tripflow.operators.cleaning import clean_trips
from tripflow.operators.merge import multiset_difference
from tripflow.operators.outliers import flag_outliers
from tripflow.operators.rejects import rejected_trips
from tripflow.schema import RAW_SCHEMA

COPIES = 300_000


def _raw(spark, n_copies: int, n_distinct: int, source_file=None):
    """n_copies identical trips plus n_distinct trips that differ in fare, all in zone 161.

    ``source_file`` may give each row's file as a Column over the row ``id``.
    """
    ids = spark.range(n_copies + n_distinct)
    fare = F.when(F.col("id") < n_copies, F.lit(10.0)).otherwise((F.col("id") % 997).cast("double") + 1.0)
    cols = {
        "VendorID": F.lit(1),
        "tpep_pickup_datetime": F.lit("2024-01-15 10:00:00").cast("timestamp_ntz"),
        "tpep_dropoff_datetime": F.lit("2024-01-15 10:30:00").cast("timestamp_ntz"),
        "passenger_count": F.lit(1.0),
        "trip_distance": F.lit(3.0),
        "RatecodeID": F.lit(1.0),
        "store_and_fwd_flag": F.lit("N"),
        "PULocationID": F.lit(161),
        "DOLocationID": F.lit(4),
        "payment_type": F.lit(1).cast("bigint"),
        "fare_amount": fare,
        "extra": F.lit(0.5), "mta_tax": F.lit(0.5),
        "tip_amount": F.when(F.col("id") < n_copies, F.lit(1.0)).otherwise(F.col("id").cast("double")),
        "tolls_amount": F.lit(0.0), "improvement_surcharge": F.lit(1.0),
        "total_amount": fare + F.lit(5.0), "congestion_surcharge": F.lit(2.5), "Airport_fee": F.lit(0.0),
        "source_file": source_file if source_file is not None else F.lit("cab_trips_2024-01_hot.parquet"),
    }
    return ids.select(*[cols[f.name].cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])


def test_hot_group_of_copies(spark):
    raw = _raw(spark, COPIES, 1000)
    assert clean_trips(raw).count() == 1001
    reasons = {r["reason"]: r["count"] for r in rejected_trips(raw).groupBy("reason").count().collect()}
    assert reasons == {"duplicate": COPIES - 1}


def test_multiset_difference_of_hot_group(spark):
    left = spark.range(COPIES).select(F.lit("same").alias("k"))
    right = spark.range(7).select(F.lit("same").alias("k"))
    assert multiset_difference(left, right).count() == COPIES - 7


def test_fences_with_hot_zone(spark):
    raw = _raw(spark, COPIES, 1000).select(F.col("PULocationID").alias("pu_location_id"), "fare_amount")
    (row,) = flag_outliers(raw).collect()
    assert row["q1"] == 10.0 and row["q3"] == 10.0 and row["outliers"] == 1000 - 1


def test_rejections_by_file_with_hot_group(spark):
    from tripflow.operators.rejects import rejections_by_file

    # The hot group's copies are split over two made-up files by row id parity.
    odd_copy = (F.col("id") < COPIES) & (F.col("id") % 2 == 1)
    raw = _raw(spark, COPIES, 1000, F.when(odd_copy, F.lit("b.parquet")).otherwise(F.lit("a.parquet")))
    got = {(r["source_file"], r["reason"]): (r["rejected_rows"], r["file_rows"])
           for r in rejections_by_file(raw).collect()}
    half = COPIES // 2
    assert got == {("a.parquet", "duplicate"): (half - 1, half + 1000), ("b.parquet", "duplicate"): (half, half)}
