"""Keyed upsert, multiset difference and skew-safe row replication."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of copies one generated row may expand into within one task.
REPLICATE_CHUNK = 100_000


class DuplicateKeyError(ValueError):
    """The source of an upsert holds a key more than once."""


def null_safe_key_match(left: DataFrame, right: DataFrame, keys) -> Column:
    """Join condition equating each key of two aliased frames, NULL equal to NULL."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def _hashable(df: DataFrame, column: str) -> Column:
    """A column value with the float forms that compare equal made identical."""
    c = F.col(column)
    if dict(df.dtypes)[column] in ("double", "float"):
        return F.when(F.isnan(c), F.lit(float("nan"))).when(c == 0, F.lit(0.0)).otherwise(c)
    return c


def with_row_hash(df: DataFrame, columns, name: str = "_row_hash") -> DataFrame:
    """Add a 64-bit hash of the given columns (rows equal on them hash equally)."""
    return df.withColumn(name, F.xxhash64(*[_hashable(df, c) for c in columns]))


def rows_not_in(left: DataFrame, right: DataFrame, columns) -> DataFrame:
    """Rows of ``left`` that have no row of ``right`` equal on ``columns`` (NULL equals NULL).

    Both sides are shuffled and sorted on one 64-bit row hash instead of all
    compared columns; the full NULL-safe equality is still checked for every
    pair with equal hashes, so a hash collision can never drop a row.
    """
    cols = list(columns)
    lh = with_row_hash(left, cols).alias("l")
    rh = with_row_hash(right.select(*cols), cols).alias("r")
    # Kept out of the equi-join keys on purpose: the hash alone drives the join.
    same = F.coalesce(
        F.struct(*[F.col(f"l.{c}") for c in cols]).eqNullSafe(F.struct(*[F.col(f"r.{c}") for c in cols])),
        F.lit(False),
    )
    return lh.join(rh, (F.col("l._row_hash") == F.col("r._row_hash")) & same, "left_anti").drop("_row_hash")


def assert_unique_keys(df: DataFrame, keys) -> None:
    """Raise DuplicateKeyError when any key occurs more than once.

    Grouping is partial-aggregated, so a very hot key is counted map-side before
    it is shuffled; only one offending key is brought to the driver.
    """
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"upsert source repeats key {dup[0].asDict()}")


def upsert(target: DataFrame, source: DataFrame, keys, check_keys: bool = True) -> DataFrame:
    """Merge source into target on keys (NULL equals NULL).

    Target rows whose key is in the source are replaced by the source row (a key
    repeated in the target stays repeated), source rows with new keys are
    inserted and all other target rows stay unchanged. A source that repeats a
    key is an error.

    The target side goes through a left outer join, which adaptive execution can
    split when one key holds many target rows; new source rows are found with an
    anti-join against the target's distinct keys, which a partial aggregate has
    already collapsed.
    """
    keys = list(keys)
    if check_keys:
        assert_unique_keys(source, keys)
    columns = target.columns
    t = target.alias("t")
    s = source.select(*columns, F.lit(True).alias("_in_s")).alias("s")
    matched = F.col("s._in_s").isNotNull()
    kept_or_replaced = t.join(s, null_safe_key_match(t, s, keys), "left_outer").select(
        *[F.when(matched, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in columns]
    )
    target_keys = target.select(*keys).distinct().alias("k")
    src = source.select(*columns).alias("n")
    inserted = src.join(target_keys, null_safe_key_match(src, target_keys, keys), "left_anti")
    return kept_or_replaced.unionByName(inserted)


def replicate_rows(df: DataFrame, count_col: str, chunk: int = REPLICATE_CHUNK) -> DataFrame:
    """Emit each row ``count_col`` times, spreading big counts over many tasks.

    Rows asking for at most ``chunk`` copies expand in place. A row asking for
    more first becomes ceil(n / chunk) chunk rows, which are hash-partitioned on
    the row and chunk number so one huge group is cut across tasks; each chunk
    then expands into at most ``chunk`` copies.
    """
    data_cols = [c for c in df.columns if c != count_col]
    n = F.col(count_col)
    small = (
        df.where((n > 0) & (n <= chunk))
        .withColumn("_i", F.explode(F.sequence(F.lit(1), n.cast("int"))))
        .select(*data_cols)
    )
    big = (
        df.where(n > chunk)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), ((n - 1) / F.lit(chunk)).cast("long"))))
        .withColumn("_copies", F.least(n - F.col("_chunk") * F.lit(chunk), F.lit(chunk)).cast("int"))
        .repartition("_chunk", *data_cols)
        .withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*data_cols)
    )
    return small.unionByName(big)


def multiset_difference(left: DataFrame, right: DataFrame, columns=None) -> DataFrame:
    """Rows of left minus rows of right as multisets (NULL equals NULL).

    A row occurring a times in left and b times in right appears max(a - b, 0)
    times. Both sides are counted per distinct row with map-side partial
    aggregation before the shuffle, so repeated rows never travel one by one,
    and large surpluses are expanded by ``replicate_rows`` across tasks.
    """
    cols = list(columns or left.columns)
    tagged = left.select(*cols, F.lit(1).alias("_w")).unionByName(right.select(*cols, F.lit(-1).alias("_w")))
    counted = tagged.groupBy(*cols).agg(F.sum("_w").alias("_n"))
    return replicate_rows(counted.where(F.col("_n") > 0), "_n")
