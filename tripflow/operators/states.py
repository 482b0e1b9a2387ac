"""Trip summaries as sums and sets that can be added up.

An average or a number of distinct zones cannot be updated by a late trip, but what it is made of
can. A state holds this for one pickup date, zone and hour. States of several batches, merged,
give the summaries of all their trips; sums of fractions may differ in their last digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.config import parse_date
from tripflow.operators.summaries import airport_trip_count
from tripflow.schema import DAILY_COLUMNS, ZONE_HOUR_COLUMNS, ZONE_HOUR_KEYS

# Averages of the summaries and the trip columns that they are taken of.
AVERAGES = {
    "avg_distance_miles": "trip_distance",
    "avg_duration_minutes": "trip_duration_minutes",
    "avg_fare": "fare_amount",
    "avg_tip": "tip_amount",
    "avg_tip_pct": "tip_pct",
    "avg_speed_mph": "speed_mph",
}


def zone_hour_states(trips: DataFrame) -> DataFrame:
    """The state of each pickup date, zone and hour of these trips."""
    parts = [part for c in AVERAGES.values() for part in (F.sum(c).alias(f"{c}_sum"), F.count(c).alias(f"{c}_count"))]
    return trips.groupBy(*ZONE_HOUR_KEYS).agg(
        F.count("*").alias("trips"), F.sum("passenger_count").cast("bigint").alias("passengers"), F.sum("total_amount").alias("revenue"),
        airport_trip_count().alias("airport_trips"), *parts, F.collect_set("do_location_id").alias("destinations"))


def _measures(trips: str) -> list[Column]:
    """What both summaries have; an average over no values is NULL."""
    averages = [F.try_divide(F.sum(f"{c}_sum"), F.sum(f"{c}_count")).alias(name) for name, c in AVERAGES.items()]
    return [F.sum("trips").alias(trips), F.sum("passengers").alias("total_passengers"), F.sum("revenue").alias("total_revenue"),
            F.sum("airport_trips").alias("airport_trips"), *averages]


def zone_hour_from_states(states: DataFrame, run_date=None) -> DataFrame:
    """The zone-hour summary of all trips in the states, with exact numbers of destinations."""
    destinations = F.size(F.array_distinct(F.flatten(F.collect_list("destinations")))).cast("bigint")
    merged = states.groupBy(*ZONE_HOUR_KEYS).agg(*_measures("trip_count"), destinations.alias("unique_destinations"))
    return merged.withColumn("report_date", F.lit(parse_date(run_date))).select(*ZONE_HOUR_COLUMNS)


def daily_from_states(states: DataFrame, run_date=None) -> DataFrame:
    """The daily summary of all trips in the states, with exact numbers of pickup zones."""
    merged = states.groupBy("pickup_date").agg(*_measures("total_trips"), F.count_distinct("pu_location_id").alias("active_pickup_zones"))
    return merged.withColumn("metric_date", F.lit(parse_date(run_date))).select(*DAILY_COLUMNS)
