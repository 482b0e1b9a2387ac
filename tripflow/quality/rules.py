"""Check definitions and their compiler.

A check is an aggregate Column (its observed value) and a pass condition. All
checks on one table are evaluated by a single grouped aggregate keyed by the
checked date, then left-joined from a spine of requested dates so a date with no
rows still gets a result, and finally turned from one wide row per date into one
row per check with ``inline``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASS, FAIL, SKIP = "PASS", "FAIL", "SKIP"


class ValidationError(RuntimeError):
    """Raised when a gate's verdict is FAIL and the caller asked to be stopped."""


@dataclass(frozen=True)
class Check:
    """One reported check.

    ``observed`` is an aggregate over the scoped rows. The check passes when
    ``observed <= threshold`` (mode 'max') or ``observed >= threshold`` (mode 'min').
    When ``selected`` is given and evaluates to 0, the status is SKIP.
    """

    name: str
    observed: Column
    threshold: int = 0
    mode: str = "max"
    selected: Column | None = None
    table: str | None = None


def violations(predicate: Column) -> Column:
    """Rows where the predicate is true; a NULL predicate is not a violation."""
    return F.count_if(F.coalesce(predicate, F.lit(False)))


def nulls(column: str) -> Column:
    return F.count_if(F.col(column).isNull())


def _status(observed: Column, check: Check, selected: Column | None) -> Column:
    ok = observed <= F.lit(check.threshold) if check.mode == "max" else observed >= F.lit(check.threshold)
    status = F.when(ok, F.lit(PASS)).otherwise(F.lit(FAIL))
    if selected is not None:
        status = F.when(F.coalesce(selected, F.lit(0)) == 0, F.lit(SKIP)).otherwise(status)
    return status


def evaluate_checks(scoped: DataFrame, day: Column, checks: list[Check], spine: DataFrame,
                    spine_key: Column | None = None) -> DataFrame:
    """Evaluate checks per date in one aggregate.

    ``scoped`` holds the rows already limited to the requested dates (so filters
    reach the scan); ``day`` maps a row to its date key; ``spine`` has one row per
    requested ``run_date``; ``spine_key`` maps a spine row to the same key as
    ``day`` (default: the run date itself).
    """
    aggs = []
    for i, c in enumerate(checks):
        aggs.append(c.observed.alias(f"_o{i}"))
        if c.selected is not None:
            aggs.append(c.selected.alias(f"_s{i}"))
    wide = scoped.groupBy(day.alias("_key")).agg(*aggs)
    key = spine_key if spine_key is not None else F.col("run_date")
    joined = spine.withColumn("_key", key).join(wide, "_key", "left")
    rows = []
    for i, c in enumerate(checks):
        observed = F.coalesce(F.col(f"_o{i}"), F.lit(0)).cast("bigint")
        selected = F.col(f"_s{i}") if c.selected is not None else None
        rows.append(
            F.struct(
                F.lit(c.name).alias("check"),
                observed.alias("observed"),
                _status(observed, c, selected).alias("status"),
                F.lit(c.threshold).cast("bigint").alias("threshold"),
                F.lit(c.table).cast("string").alias("table_name"),
            )
        )
    return joined.select("run_date", F.inline(F.array(*rows)))


def constant_check(spine: DataFrame, name: str, observed: int, threshold: int = 0, mode: str = "max",
                   table: str | None = None) -> DataFrame:
    """A check whose observed value was computed once for the whole table."""
    ok = observed <= threshold if mode == "max" else observed >= threshold
    return spine.select(
        "run_date",
        F.lit(name).alias("check"),
        F.lit(observed).cast("bigint").alias("observed"),
        F.lit(PASS if ok else FAIL).alias("status"),
        F.lit(threshold).cast("bigint").alias("threshold"),
        F.lit(table).cast("string").alias("table_name"),
    )


def verdict(report: DataFrame) -> DataFrame:
    """One 'all' row per run date: observed = FAIL rows, PASS when there are none."""
    return report.groupBy("run_date").agg(
        F.lit("all").alias("check"),
        F.count_if(F.col("status") == F.lit(FAIL)).cast("bigint").alias("observed"),
        F.when(F.count_if(F.col("status") == F.lit(FAIL)) == 0, F.lit(PASS)).otherwise(F.lit(FAIL)).alias("status"),
        F.lit(0).cast("bigint").alias("threshold"),
        F.lit(None).cast("string").alias("table_name"),
    )


def null_count(df: DataFrame, column: str) -> int:
    """NULLs of one column over a whole table.

    The IsNull filter reaches the Parquet scan, whose null-count statistics let
    it skip row groups without NULLs.
    """
    return df.where(F.col(column).isNull()).count()
