"""Expected trips of each pickup zone and hour for the coming days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.config import parse_date
from tripflow.session import new_run_dir

_CELL = ["pu_location_id", "pickup_date", "pickup_hour"]


def _settled(cells: DataFrame, name: str) -> DataFrame:
    """Add ``name``: the ``count`` of a cell, drawn towards the ``usual`` one as far as chance explains their difference.

    Counts of chance events vary by their mean. What the squared differences exceed this by is
    real, and that share of each difference is kept.
    """
    chance, found = cells.agg(F.sum("usual"), F.sum((F.col("count") - F.col("usual")) ** 2)).first()
    kept = max(0.0, 1 - chance / found) if found else 0.0
    return cells.withColumn(name, F.col("usual") + kept * (F.col("count") - F.col("usual")))


def forecast_zone_demand(spark: SparkSession, trips: DataFrame, start, days: int = 7, history_days: int = 28) -> DataFrame:
    """Predicted and actual trips for each zone and hour of the ``days`` from ``start`` on.

    Zones are those with any trip before ``start``; later trips change no prediction. A zone's
    trips in an hour are usually its share of all trips times the hour's share, and an hour's
    trips on a weekday are usually a seventh of those in the week. Both are corrected by what the last
    ``history_days``, whole weeks, show beyond chance. Trips are counted by zone, date and
    hour first; all else works on these counts.
    """
    start = parse_date(start)
    if history_days < 7 or history_days % 7:
        raise ValueError("the history must be whole weeks, so that each weekday counts alike")
    folder = new_run_dir(spark, "demand")
    trips.groupBy(*_CELL).agg(F.count("*").alias("count")).write.parquet(folder)
    counts = spark.read.parquet(folder)
    past = counts.where(F.col("pickup_date") < F.lit(start))
    recent = past.where(F.col("pickup_date") >= F.lit(start - dt.timedelta(days=history_days)))
    hours = past.select("pu_location_id").distinct().withColumn("pickup_hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    total = recent.agg(F.sum("count")).first()[0] or 1

    def of(*keys: str):
        return F.sum("count").over(Window.partitionBy(*keys))

    by_zone = hours.join(recent.groupBy("pu_location_id", "pickup_hour").agg(F.sum("count").alias("count")), ["pu_location_id", "pickup_hour"], "left").fillna(0, "count")
    by_zone = _settled(by_zone.withColumn("usual", of("pu_location_id") * of("pickup_hour") / total), "trips").drop("count", "usual")
    week = spark.range(7 * 24).select((F.col("id") % 7 + 1).cast("int").alias("weekday"), F.floor(F.col("id") / 7).cast("int").alias("pickup_hour"))
    by_weekday = week.join(recent.groupBy(F.dayofweek("pickup_date").alias("weekday"), "pickup_hour").agg(F.sum("count").alias("count")), ["weekday", "pickup_hour"], "left").fillna(0, "count")
    by_weekday = _settled(by_weekday.withColumn("usual", of("pickup_hour") / 7), "settled")
    by_weekday = by_weekday.select("weekday", "pickup_hour", F.coalesce(F.try_divide("settled", "usual"), F.lit(1.0)).alias("factor"))

    dates = F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=days - 1)))
    coming = by_zone.withColumn("pickup_date", F.explode(dates)).withColumn("weekday", F.dayofweek("pickup_date"))
    predicted = F.greatest(F.col("trips") * F.col("factor") / history_days, F.lit(0.0))
    return coming.join(by_weekday, ["weekday", "pickup_hour"]).join(counts, _CELL, "left").select(
        *_CELL, predicted.alias("predicted_trips"), F.coalesce("count", F.lit(0)).cast("long").alias("actual_trips"))
