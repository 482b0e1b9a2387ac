"""Interquartile-range fences of fares per pickup zone, exact and approximate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.session import shared_work_dir

# Accuracy of the approximate quantile sketch: rank error at most n / accuracy.
APPROX_ACCURACY = 10_000
# Size of stored sketches: the rank error is about n / 10,000, and none up to this many values.
SKETCH_SIZE = 65_535
# Most groups whose fences are broadcast.
BROADCAST_GROUPS = 100_000


def _fences(quartiles: DataFrame, k: float) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return quartiles.withColumns(
        {"lower_fence": F.col("q1") - F.lit(k) * iqr, "upper_fence": F.col("q3") + F.lit(k) * iqr}
    )


def _present(trips: DataFrame, group: str, value: str) -> DataFrame:
    return trips.where(F.col(group).isNotNull() & F.col(value).isNotNull()).select(group, value)


def _named_fences(quartiles: DataFrame, group: str, k: float) -> DataFrame:
    """Fences from the two quartiles in ``_q``."""
    ends = [F.get(F.col("_q"), i).cast("double").alias(name) for i, name in enumerate(("q1", "q3"))]
    return _fences(quartiles.select(group, *ends), k)


def _with_outliers(fences: DataFrame, values: DataFrame, group: str, value: str, weight: Column) -> DataFrame:
    """The fences with the summed weight of the values outside them."""
    v = F.col(value)
    outside = (v < F.col("lower_fence")) | (v > F.col("upper_fence"))
    outliers = values.join(fences.select(group, "lower_fence", "upper_fence"), group).groupBy(group).agg(
        F.coalesce(F.sum(F.when(outside, weight)), F.lit(0)).cast("bigint").alias("outliers")
    )
    return fences.join(outliers, group).select(group, "q1", "q3", "lower_fence", "upper_fence", "outliers")


def flag_outliers(trips: DataFrame, group: str = "pu_location_id", value: str = "fare_amount", k: float = 1.5) -> DataFrame:
    """Quartiles, fences ``q1 - k*IQR`` and ``q3 + k*IQR`` and the number of values outside, per group.

    Trips are first reduced to one row per (group, value) with its count, a
    partial aggregate keyed on both, so a hot group is spread over many tasks by
    its values. Quartiles (linear interpolation at p*(n-1)) are Spark's
    ``percentile`` over those distinct values weighted by their counts; outliers
    are summed from the same counts, so the trips are scanned once and never
    joined back.
    """
    counts = _present(trips, group, value).groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    quartiles = counts.groupBy(group).agg(
        F.percentile(F.col(value), F.array(F.lit(0.25), F.lit(0.75)), F.col("_n")).alias("_q")
    )
    return _with_outliers(_named_fences(quartiles, group, k), counts, group, value, F.col("_n"))


def fare_outlier_fences_approx(trips: DataFrame, group: str = "pu_location_id", value: str = "fare_amount",
                               k: float = 1.5, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """As ``flag_outliers``, with quartiles from a sketch of bounded size per group.

    The rank error is at most n / accuracy. Both passes over the trips, for the sketches
    and for the count of outliers, are combined inside each task, so no trip is shuffled
    as long as the fences are few enough to be broadcast.
    """
    values = _present(trips, group, value)
    quartiles = values.groupBy(group).agg(F.percentile_approx(value, [0.25, 0.75], accuracy).alias("_q"))
    shared_work_dir(trips.sparkSession)
    fences = _named_fences(quartiles, group, k).checkpoint()
    if fences.count() <= BROADCAST_GROUPS:
        fences = F.broadcast(fences)
    return _with_outliers(fences, values, group, value, F.lit(1))


def value_sketches(trips: DataFrame, keys: list[str], value: str = "fare_amount", size: int = SKETCH_SIZE) -> DataFrame:
    """A mergeable sketch of the values of each group, of bounded size, in ``sketch``.

    Groups without any value have none.
    """
    return trips.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.kll_sketch_agg_double(F.col(value).cast("double"), size).alias("sketch"))


def fences_from_sketches(sketches: DataFrame, keys: list[str], k: float = 1.5, size: int = SKETCH_SIZE) -> DataFrame:
    """Number of values, quartiles and fences of each group, from sketches of its parts; no value is read again."""
    merged = sketches.groupBy(*keys).agg(F.kll_merge_agg_double("sketch", size).alias("sketch"))
    quartiles = merged.select(
        *keys, F.kll_sketch_get_n_double("sketch").alias("n"),
        *[F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name) for name, p in (("q1", 0.25), ("q3", 0.75))])
    return _fences(quartiles, k)
