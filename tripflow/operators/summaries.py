"""Zone-hour and daily summaries and the table-level counts of a load.

Every measure is a built-in aggregate, so Spark runs a partial (map-side)
aggregate before the shuffle on the grouping keys; a busy pickup zone is
therefore combined inside each task before any row moves. Averages are plain
means of per-trip values, never ratios of sums, and the daily summary is
computed from trips, never from the zone-hour rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.config import CleaningRules, parse_date
from tripflow.operators.cleaning import clean_trips
from tripflow.operators.enrich import add_metrics, speed_ok
from tripflow.schema import DAILY_COLUMNS, ZONE_HOUR_COLUMNS, ZONE_HOUR_KEYS

# Relative standard error of the approximate distinct count of pickup zones.
ACTIVE_ZONES_RSD = 0.05


def airport_trip_count(flag: str = "is_airport_trip") -> Column:
    """Rows whose airport flag is true; false and NULL do not count."""
    return F.count_if(F.coalesce(F.col(flag), F.lit(False)))


def unique_destination_count(col: str = "do_location_id") -> Column:
    """Exact number of distinct non-NULL dropoff zones.

    The zones of a group are gathered as a set: a distinct count beside other measures would move
    one row with all measures for each group and zone, which are nearly as many as the trips.
    """
    return F.size(F.collect_set(col)).cast("bigint")


def active_zone_count(col: str = "pu_location_id", rsd: float = ACTIVE_ZONES_RSD, exact: bool = False) -> Column:
    """Distinct non-NULL pickup zones, approximate (HyperLogLog++) by default."""
    return F.count_distinct(F.col(col)) if exact else F.approx_count_distinct(F.col(col), rsd)


def zone_hour_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("passenger_count").cast("bigint").alias("total_passengers"),
        F.avg("trip_distance").alias("avg_distance_miles"),
        F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("tip_amount").alias("avg_tip"),
        F.avg("tip_pct").alias("avg_tip_pct"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("speed_mph").alias("avg_speed_mph"),
        airport_trip_count().alias("airport_trips"),
        unique_destination_count().alias("unique_destinations"),
    ]


def daily_measures(exact_zones: bool = False) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("passenger_count").cast("bigint").alias("total_passengers"),
        F.avg("trip_distance").alias("avg_distance_miles"),
        F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("tip_pct").alias("avg_tip_pct"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("speed_mph").alias("avg_speed_mph"),
        airport_trip_count().alias("airport_trips"),
        active_zone_count(exact=exact_zones).alias("active_pickup_zones"),
    ]


def zone_hour_summary(trips: DataFrame, run_date=None) -> DataFrame:
    """Trip measures per pickup date, pickup zone and pickup hour, stamped with the run date."""
    day = parse_date(run_date)
    out = trips.groupBy(*ZONE_HOUR_KEYS).agg(*zone_hour_measures()).withColumn("report_date", F.lit(day))
    return out.select(*ZONE_HOUR_COLUMNS)


def daily_summary(trips: DataFrame, run_date=None, exact_zones: bool = False) -> DataFrame:
    """Trip measures per pickup date, stamped with the run date."""
    day = parse_date(run_date)
    out = trips.groupBy("pickup_date").agg(*daily_measures(exact_zones)).withColumn("metric_date", F.lit(day))
    return out.select(*DAILY_COLUMNS)


def unique_destinations(trips: DataFrame) -> DataFrame:
    """Exact distinct dropoff zones per pickup date, zone and hour."""
    return trips.groupBy(*ZONE_HOUR_KEYS).agg(unique_destination_count().alias("unique_destinations"))


def active_pickup_zones(trips: DataFrame, exact: bool = False) -> DataFrame:
    """Approximate distinct pickup zones per pickup date."""
    return trips.groupBy("pickup_date").agg(active_zone_count(exact=exact).alias("active_pickup_zones"))


def airport_trip_counts(trips: DataFrame) -> DataFrame:
    """Airport trips per pickup date."""
    return trips.groupBy("pickup_date").agg(airport_trip_count().alias("airport_trips"))


def table_extent(trips: DataFrame) -> DataFrame:
    """Total rows and the earliest and latest non-NULL pickup."""
    return trips.agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.min("pickup_datetime").alias("earliest_pickup"),
        F.max("pickup_datetime").alias("latest_pickup"),
    )


def load_history(trips: DataFrame) -> DataFrame:
    """Stored rows per processing date, newest first."""
    return (
        trips.groupBy("processing_date")
        .agg(F.count(F.lit(1)).alias("trip_rows"))
        .orderBy(F.col("processing_date").desc_nulls_last())
    )


# Days after the end of its pickup month past which a loaded row counts as late.
LATE_LOAD_AFTER_DAYS = 7


def load_lag(trips: DataFrame, late_after_days: int = LATE_LOAD_AFTER_DAYS) -> DataFrame:
    """Per processing date, how long after the end of their pickup month rows were loaded.

    Trips arrive in monthly batches, so a row's lag is the number of days from
    the last day of its pickup month to its processing date. Per load: rows,
    the pickup-date span, the largest lag and the rows loaded more than
    ``late_after_days`` after their month ended (re-runs and stray old pickups
    show up there). Rows without a pickup date count only in ``trip_rows``. One
    partial aggregate keyed by the load date, so a load holding most of the rows
    is combined inside each task.
    """
    lag = F.datediff(F.col("processing_date"), F.last_day(F.col("pickup_date")))
    return trips.groupBy("processing_date").agg(
        F.count(F.lit(1)).alias("trip_rows"),
        F.min("pickup_date").alias("earliest_pickup_date"),
        F.max("pickup_date").alias("latest_pickup_date"),
        F.max(lag).alias("max_days_after_month_end"),
        F.count_if(lag > F.lit(late_after_days)).alias("late_rows"),
    )


def _row_count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def combine_counts(*counts: DataFrame) -> DataFrame:
    """Merge single-row count frames into one row without a cross join.

    Each input is a one-row aggregate; their union is summed column by column,
    so the work stays one Spark job with one tiny final aggregate.
    """
    merged = counts[0]
    for c in counts[1:]:
        merged = merged.unionByName(c, allowMissingColumns=True)
    return merged.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in merged.columns])


def cleaning_retention(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Rows in, rows out and the percentage kept (0.0 for empty input)."""
    counts = combine_counts(_row_count(raw, "rows_in"), _row_count(cleaned, "rows_out"))
    return counts.select(
        "rows_in",
        "rows_out",
        F.coalesce(F.try_divide(F.col("rows_out") * F.lit(100.0), F.col("rows_in")), F.lit(0.0)).alias("pct_kept"),
    )


def load_counts(raw: DataFrame, run_date=None, rules=None) -> DataFrame:
    """Row counts of a load computed from the raw records with one deduplication.

    Cleaned rows, fact rows (after the speed rule) and the number of zone-hour
    and daily groups all come from one aggregate over the cleaned trips, so the
    whole-row deduplication is shuffled once; the raw count is a separate scan
    that reads no column data. Fact rows always carry a pickup date, zone and
    hour, so distinct key tuples count the summary groups exactly.
    """
    rules = rules or CleaningRules()
    trips = add_metrics(clean_trips(raw, rules)).withColumn("_fact", speed_ok(rules))
    fact = F.col("_fact")
    stats = trips.agg(
        F.count(F.lit(1)).alias("cleaned_rows"),
        F.count_if(fact).alias("fact_rows"),
        F.count_distinct(F.when(fact, F.struct(*ZONE_HOUR_KEYS))).alias("zone_hour_rows"),
        F.count_distinct(F.when(fact, F.col("pickup_date"))).alias("daily_rows"),
    )
    counts = combine_counts(_row_count(raw, "raw_rows"), stats)
    return counts.select(
        F.lit(parse_date(run_date)).alias("run_date"),
        "raw_rows", "cleaned_rows", "fact_rows", "zone_hour_rows", "daily_rows",
    )


def route_travel_times(fact: DataFrame) -> DataFrame:
    """Typical and slow travel times and the typical fare of each route by pickup hour.

    A route leads from one zone to another, or stays in one. Percentiles are exact; their
    state grows with a route's distinct durations and fares, not with its trips.
    """
    duration = F.percentile("trip_duration_minutes", [0.5, 0.9])
    return fact.groupBy("pu_location_id", "do_location_id", "pickup_hour").agg(
        F.count(F.lit(1)).alias("trips"),
        F.get(duration, F.lit(0)).alias("median_minutes"),
        F.get(duration, F.lit(1)).alias("p90_minutes"),
        F.percentile("fare_amount", 0.5).alias("median_fare"),
    )
