"""Small trip tables built by the tests, with the boundary rows they exercise.

All values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from tripflow.schema import RAW_SCHEMA

D = dt.datetime

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]


def raw_row(**changes):
    """One valid raw trip (three hours, 30 miles) with the given raw columns changed."""
    base = {
        "VendorID": 1,
        "tpep_pickup_datetime": D(2024, 1, 15, 10, 0),
        "tpep_dropoff_datetime": D(2024, 1, 15, 13, 0),
        "passenger_count": 1.0,
        "trip_distance": 30.0,
        "RatecodeID": 1.0,
        "store_and_fwd_flag": "N",
        "PULocationID": 161,
        "DOLocationID": 4,
        "payment_type": 1,
        "fare_amount": 60.0,
        "extra": 0.5,
        "mta_tax": 0.5,
        "tip_amount": 5.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 70.0,
        "congestion_surcharge": 2.5,
        "Airport_fee": 0.0,
        "source_file": "cab_trips_2024-01_000-00.parquet",
    }
    base.update(changes)
    return tuple(base[c] for c in RAW_COLUMNS)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def thursday_trips():
    """Three valid trips of one day, in the morning, at rush hour (to an airport) and at night."""
    return [
        raw_row(tpep_pickup_datetime=D(2024, 3, 7, 8, 5), tpep_dropoff_datetime=D(2024, 3, 7, 8, 29), passenger_count=4.0,
                trip_distance=7.6, PULocationID=75, DOLocationID=236, fare_amount=28.0, tip_amount=7.0, total_amount=41.0),
        raw_row(tpep_pickup_datetime=D(2024, 3, 7, 17, 40), tpep_dropoff_datetime=D(2024, 3, 7, 18, 16), passenger_count=1.0,
                trip_distance=4.5, PULocationID=48, DOLocationID=1, fare_amount=36.0, tip_amount=0.0, total_amount=40.0),
        raw_row(tpep_pickup_datetime=D(2024, 3, 7, 21, 10), tpep_dropoff_datetime=D(2024, 3, 7, 21, 22), passenger_count=2.0,
                trip_distance=3.0, PULocationID=75, DOLocationID=75, fare_amount=15.0, tip_amount=1.5, total_amount=20.0),
    ]
