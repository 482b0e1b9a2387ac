"""One current version of each trip, where deliveries brought corrected copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.config import CleaningRules
from tripflow.operators.cleaning import cleaning_filter, to_canonical
from tripflow.operators.enrich import enrich_trips, with_fact_columns
from tripflow.operators.merge import rows_not_in
from tripflow.operators.summaries import daily_summary, zone_hour_summary
from tripflow.quality.suite import DUPLICATE_KEYS
from tripflow.schema import CANONICAL_COLUMNS
from tripflow.sources.lake import write_partitioned


def trip_versions(raw: DataFrame, landings: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """The distinct valid trips, each with the time at which a file that holds it last landed."""
    landed = landings.groupBy(F.col("file_name").alias("source_file")).agg(F.max("landed_at").alias("landed_at"))
    valid = to_canonical(raw).where(cleaning_filter(rules)).join(landed, "source_file", "left")
    return enrich_trips(valid.groupBy(*CANONICAL_COLUMNS).agg(F.max("landed_at").alias("landed_at")), rules)


def settle_trips(spark: SparkSession, raw: DataFrame, landings: DataFrame, root: str, run_date=None,
                 rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Store the current version of each trip, its replaced versions, and both summaries; return the current ones.

    Trips alike in both times, both zones and the fare are versions of one trip. The one whose
    file landed last is current; on ties the one with the greatest total, then with the greatest
    tip, then with the greatest other columns, so that the choice is always the same. Files that
    never landed count as the earliest. ``versions`` is the number of versions of a trip.

    Tables below ``root``: ``trips`` and ``replaced`` by pickup date, ``zone_hour`` and ``daily``.
    A trip with very many versions is reduced in each task before it moves.
    """
    # Derived columns follow from the others and are added where trips are stored.
    trip_versions(raw, landings, rules).select(*CANONICAL_COLUMNS, "pickup_date", "landed_at").write.parquet(f"{root}/versions")
    versions = spark.read.parquet(f"{root}/versions")
    order = ["landed_at", "total_amount", "tip_amount"]
    latest = F.max(F.struct(*order, *[column for column in [*CANONICAL_COLUMNS, "pickup_date"] if column not in order]))
    current = versions.groupBy(*DUPLICATE_KEYS).agg(latest.alias("latest"), F.count("*").alias("versions"))
    current = current.select(*[F.col(f"latest.{column}") for column in [*CANONICAL_COLUMNS, "pickup_date"]], "versions")
    write_partitioned(current, f"{root}/trips", ["pickup_date"], derive=with_fact_columns)
    current = spark.read.parquet(f"{root}/trips")
    write_partitioned(rows_not_in(versions, current, CANONICAL_COLUMNS), f"{root}/replaced", ["pickup_date"], derive=with_fact_columns)
    zone_hour_summary(current, run_date).write.parquet(f"{root}/zone_hour")
    daily_summary(current, run_date).write.parquet(f"{root}/daily")
    return current
