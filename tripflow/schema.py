"""Column names and types of the raw, canonical, fact and serving shapes."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw source column -> canonical column. Names not listed keep their spelling.
RAW_TO_CANONICAL = {
    "VendorID": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "RatecodeID": "rate_code_id",
    "PULocationID": "pu_location_id",
    "DOLocationID": "do_location_id",
    "Airport_fee": "airport_fee",
}

# The 19 canonical trip columns in source order.
CANONICAL_COLUMNS = [
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "rate_code_id",
    "store_and_fwd_flag",
    "pu_location_id",
    "do_location_id",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
]

# Columns that the cleaning step casts to 32-bit integers.
INT_CAST_COLUMNS = ["passenger_count", "pu_location_id", "do_location_id", "vendor_id", "payment_type"]

# The 11 columns that enrichment derives, in output order.
DERIVED_COLUMNS = [
    "trip_duration_minutes",
    "speed_mph",
    "fare_per_mile",
    "fare_per_minute",
    "tip_pct",
    "is_airport_trip",
    "pickup_hour",
    "pickup_date",
    "pickup_year",
    "pickup_month",
    "pickup_day",
]

FACT_COLUMNS = CANONICAL_COLUMNS + DERIVED_COLUMNS

# The 18 columns held by the serving trips table.
SERVING_TRIP_COLUMNS = [
    "pickup_datetime",
    "dropoff_datetime",
    "vendor_id",
    "passenger_count",
    "trip_distance",
    "pu_location_id",
    "do_location_id",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "trip_duration_minutes",
    "speed_mph",
    "fare_per_mile",
    "tip_pct",
    "is_airport_trip",
    "pickup_hour",
    "pickup_date",
]

ZONE_HOUR_KEYS = ["pickup_date", "pu_location_id", "pickup_hour"]

ZONE_HOUR_MEASURES = [
    "trip_count",
    "total_passengers",
    "avg_distance_miles",
    "avg_duration_minutes",
    "avg_fare",
    "avg_tip",
    "avg_tip_pct",
    "total_revenue",
    "avg_speed_mph",
    "airport_trips",
    "unique_destinations",
]

DAILY_MEASURES = [
    "total_trips",
    "total_passengers",
    "avg_distance_miles",
    "avg_duration_minutes",
    "avg_fare",
    "avg_tip_pct",
    "total_revenue",
    "avg_speed_mph",
    "airport_trips",
    "active_pickup_zones",
]

ZONE_HOUR_COLUMNS = ZONE_HOUR_KEYS + ZONE_HOUR_MEASURES + ["report_date"]
DAILY_COLUMNS = ["pickup_date"] + DAILY_MEASURES + ["metric_date"]

# Partition layout of the lake tables.
TRIP_PARTITIONS = ["pickup_year", "pickup_month", "pickup_day"]
SUMMARY_PARTITIONS = ["pickup_date"]

_D = T.DoubleType()
_I = T.IntegerType()
_L = T.LongType()

# Declared raw schema of delivered trip files, as the expected types of the
# schema check see it.
EXPECTED_RAW_TYPES = {
    "VendorID": _I,
    "tpep_pickup_datetime": T.TimestampNTZType(),
    "tpep_dropoff_datetime": T.TimestampNTZType(),
    "passenger_count": _I,
    "trip_distance": _D,
    "RatecodeID": _D,
    "store_and_fwd_flag": T.StringType(),
    "PULocationID": _I,
    "DOLocationID": _I,
    "payment_type": _I,
    "fare_amount": _D,
    "extra": _D,
    "mta_tax": _D,
    "tip_amount": _D,
    "tolls_amount": _D,
    "improvement_surcharge": _D,
    "total_amount": _D,
    "congestion_surcharge": _D,
    "Airport_fee": _D,
}

# Raw schema as delivered in the trip files (before casting).
RAW_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", _I),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", _D),
        T.StructField("trip_distance", _D),
        T.StructField("RatecodeID", _D),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", _I),
        T.StructField("DOLocationID", _I),
        T.StructField("payment_type", _L),
        T.StructField("fare_amount", _D),
        T.StructField("extra", _D),
        T.StructField("mta_tax", _D),
        T.StructField("tip_amount", _D),
        T.StructField("tolls_amount", _D),
        T.StructField("improvement_surcharge", _D),
        T.StructField("total_amount", _D),
        T.StructField("congestion_surcharge", _D),
        T.StructField("Airport_fee", _D),
        T.StructField("source_file", T.StringType()),
    ]
)
