"""Cleaning: rename, cast, row filters and whole-row deduplication.

Every operator takes and returns a DataFrame and stays inside built-in Spark
expressions, so filters on single columns reach the Parquet scan and the plan
stays in whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.config import CleaningRules
from tripflow.schema import CANONICAL_COLUMNS, INT_CAST_COLUMNS, RAW_TO_CANONICAL

DEFAULT_RULES = CleaningRules()


def normalize_columns(df: DataFrame, mapping: dict[str, str] = RAW_TO_CANONICAL) -> DataFrame:
    """Rename raw columns to canonical names.

    Source names match regardless of letter case; a mapped name missing from the
    input is skipped, and unknown columns pass through unchanged.
    """
    lower = {k.lower(): v for k, v in mapping.items()}
    renames = {c: lower[c.lower()] for c in df.columns if c.lower() in lower and c != lower[c.lower()]}
    return df.withColumnsRenamed(renames) if renames else df


def cast_columns(df: DataFrame, columns=INT_CAST_COLUMNS) -> DataFrame:
    """Cast the given columns to 32-bit integers without failing.

    A finite value is truncated toward zero; NULL, NaN, infinities and values
    outside the 32-bit range become NULL. No row is dropped.
    """
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.col(c).try_cast("int") for c in present})


def required_present() -> Column:
    return reduce(
        lambda a, b: a & b,
        [F.col(c).isNotNull() for c in ("pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id")],
    )


def time_in_order() -> Column:
    return F.col("dropoff_datetime") > F.col("pickup_datetime")


def distance_in_range(rules: CleaningRules = DEFAULT_RULES) -> Column:
    return F.col("trip_distance").between(F.lit(rules.min_distance), F.lit(rules.max_distance))


def amounts_in_range(rules: CleaningRules = DEFAULT_RULES) -> Column:
    # A NaN total is kept: Spark orders NaN above every number.
    return F.col("fare_amount").between(F.lit(rules.min_fare), F.lit(rules.max_fare)) & (
        F.col("total_amount") >= F.lit(rules.min_total)
    )


def passengers_in_range(rules: CleaningRules = DEFAULT_RULES) -> Column:
    return F.col("passenger_count").between(F.lit(rules.min_passengers), F.lit(rules.max_passengers))


def cleaning_predicates(rules: CleaningRules = DEFAULT_RULES) -> list[tuple[str, Column]]:
    """The row rules of cleaning, in the order rejection reasons are assigned."""
    return [
        ("required", required_present()),
        ("time_order", time_in_order()),
        ("distance", distance_in_range(rules)),
        ("amounts", amounts_in_range(rules)),
        ("passengers", passengers_in_range(rules)),
    ]


def _keep(df: DataFrame, predicate: Column) -> DataFrame:
    # A predicate that evaluates to NULL drops the row. The predicate is left bare
    # so Catalyst can push its single-column parts into the Parquet scan.
    return df.where(predicate)


def filter_required(df: DataFrame) -> DataFrame:
    """Keep trips with pickup time, dropoff time and both zones present."""
    return _keep(df, required_present())


def filter_time_order(df: DataFrame) -> DataFrame:
    """Keep trips whose dropoff is strictly after pickup (microsecond precision)."""
    return _keep(df, time_in_order())


def filter_distance(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Keep trips with distance within the bounds, inclusive; NULL and NaN are dropped."""
    return _keep(df, distance_in_range(rules))


def filter_amounts(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Keep trips with fare within the bounds and a total at or above the minimum."""
    return _keep(df, amounts_in_range(rules))


def filter_passengers(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Keep trips whose integer passenger count lies within the bounds."""
    return _keep(df, passengers_in_range(rules))


def cleaning_filter(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Conjunction of every row rule of cleaning; NULL counts as failing in a filter."""
    return reduce(lambda a, b: a & b, [p for _, p in cleaning_predicates(rules)])


def passes_cleaning(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """True when a canonical row passes every row rule of cleaning, never NULL."""
    return F.coalesce(cleaning_filter(rules), F.lit(False))


def drop_duplicates(df: DataFrame, columns=CANONICAL_COLUMNS) -> DataFrame:
    """One row per distinct combination of the canonical columns (NULL equals NULL).

    Only the compared columns are kept, so lineage columns such as the source
    file do not make copies of one trip look different. Spark plans this as a
    partial (map-side) aggregate followed by a shuffle on all compared columns,
    so a group with very many copies collapses before it is shuffled.
    """
    cols = [c for c in columns if c in df.columns]
    return df.select(*cols).dropDuplicates(cols)


def clean_trips(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rename, cast, drop rows failing any row rule, then remove exact duplicates."""
    canonical = cast_columns(normalize_columns(df))
    kept = canonical.where(cleaning_filter(rules))
    return drop_duplicates(kept)


def to_canonical(df: DataFrame) -> DataFrame:
    """Rename and cast only: the shape the row filters work on."""
    return cast_columns(normalize_columns(df))


def rejection_reason(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """The first failing cleaning rule of a row, or NULL when all pass."""
    expr = None
    for name, predicate in reversed(cleaning_predicates(rules)):
        failed = ~F.coalesce(predicate, F.lit(False))
        expr = F.when(failed, F.lit(name)) if expr is None else F.when(failed, F.lit(name)).otherwise(expr)
    return expr
