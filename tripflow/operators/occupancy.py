"""How many trips are under way at once, hour by hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SECOND = 1_000_000
_MINUTE, _HOUR = 60 * _SECOND, 3600 * _SECOND


def _hour(time: str) -> Column:
    """Hours since 1970 on the clock of a zone-less time."""
    return F.floor(F.unix_timestamp(time) / 3600)


def _in_hour(time: str) -> Column:
    """Microseconds since the hour began."""
    return F.minute(time).cast("long") * _MINUTE + (F.date_part(F.lit("SECOND"), F.col(time)) * _SECOND).cast("long")


def trips_under_way(trips: DataFrame) -> DataFrame:
    """Trips, the most at one instant, and the minutes they take, for each hour with any.

    A trip is under way from its pickup up to, but not including, its dropoff, and counts in each
    hour it touches. Trips must end after they begin.

    Trips become changes of the number under way, added up for each instant before they move.
    Running sums are taken within each minute, then over the minutes of an hour, so that even an
    hour with most of the trips is spread over many tasks.
    """
    ends = trips.select(_hour("pickup_datetime").alias("first"), _in_hour("pickup_datetime").alias("enters"),
                        _hour("dropoff_datetime").alias("last"), _in_hour("dropoff_datetime").alias("leaves"))
    hours = F.sequence("first", F.col("last") - F.when(F.col("leaves") == 0, 1).otherwise(0))
    parts = ends.withColumn("hour", F.explode(hours)).select(
        "hour",
        F.when(F.col("hour") == F.col("first"), F.col("enters")).otherwise(F.lit(0)).alias("enters"),
        F.when(F.col("hour") == F.col("last"), F.col("leaves")).otherwise(F.lit(_HOUR)).alias("leaves"),
    )
    enter, leave = (F.struct(F.col(at).alias("at"), F.lit(change).alias("change")) for at, change in (("enters", 1), ("leaves", -1)))
    changes = parts.select("hour", F.inline(F.array(enter, leave))).groupBy("hour", "at").agg(
        F.sum("change").alias("change"), F.count_if(F.col("change") == 1).alias("trips"))

    so_far = Window.partitionBy("hour", "minute").orderBy("at")
    minutes = changes.withColumn("minute", F.floor(F.col("at") / _MINUTE)).withColumn("level", F.sum("change").over(so_far))
    minutes = minutes.groupBy("hour", "minute").agg(
        F.max("level").alias("highest"), F.sum("change").alias("change"), F.sum("trips").alias("trips"),
        F.sum(-F.col("at") * F.col("change")).alias("busy"))
    before = F.sum("change").over(Window.partitionBy("hour").orderBy("minute")) - F.col("change")
    return minutes.withColumn("highest", F.col("highest") + before).groupBy("hour").agg(
        F.sum("trips").alias("trips"), F.max("highest").alias("peak_trips"), (F.sum("busy") / _MINUTE).alias("busy_minutes"),
    ).select((F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.col("hour").cast("int"))).alias("hour_start"),
             "trips", "peak_trips", "busy_minutes")
