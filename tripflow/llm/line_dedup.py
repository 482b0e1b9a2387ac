"""Removal of boilerplate lines that many sites share.

A HyperLogLog sketch of its sites is kept for each line's hash; sketches merge by
aggregation, so a line on every page is as cheap as a rare one. Where an estimate is too
near the threshold to be trusted, the sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.frames import BROADCAST_ROWS, cut, hinted, unused

#: A line on so many sites is boilerplate.
MIN_SITES = 10
#: Estimates that differ from the threshold by less than this share are replaced by exact
#: counts. Sketches of 4,096 registers have a standard error of 1.6 per cent.
UNSURE = 0.1
SKETCH_BITS = 12


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _hashed(docs: DataFrame) -> DataFrame:
    """One row per line that is not blank, with its document's key and its place."""
    return (
        docs.select("source", "key", F.posexplode(_lines(F.col("text"))).alias("at", "line"))
        .select("source", "key", "at", F.trim("line").alias("line"))
        .where("line <> ''")
        .select("source", "key", "at", F.xxhash64("line").alias("line"))
    )


def boilerplate_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The hashes of lines on at least ``min_sites`` distinct sites, with their spread: ``line, sites``."""
    lines = _hashed(docs)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("source", SKETCH_BITS))
    spread = lines.where("source is not null").groupBy("line").agg(estimate.alias("sites"))
    wide = cut(spread.where(F.col("sites") >= min_sites * (1 - UNSURE)))
    sure = wide.where(F.col("sites") > min_sites * (1 + UNSURE))
    unsure = hinted(cut(wide.where(F.col("sites") <= min_sites * (1 + UNSURE)).select("line")))
    exact = lines.join(unsure, "line", "left_semi").groupBy("line").agg(F.count_distinct("source").alias("sites"))
    return sure.union(exact.where(F.col("sites") >= min_sites))


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The documents without their boilerplate lines, and the number of these, ``lines_removed``.

    ``docs`` has ``text`` and ``source``, the site; all columns are returned, ``text`` changed.
    Lines are compared without blanks around them; blank lines are never removed. Lines
    without a site are not counted, but removed where they are boilerplate elsewhere. A
    document without a line of its own is a copy that spread as a whole: it is left as it is,
    for document-level deduplication.

    There is one row per input row. NULL and empty texts stay as they are.
    """
    own = docs.select(F.col("source").cast("string"), F.xxhash64(F.col("text").cast("string")).alias("key"), F.col("text").cast("string").alias("text"))
    common = hinted(cut(boilerplate_lines(own, min_sites).select("line")))
    shared = cut(_hashed(own).drop("source").join(common, "line", "left_semi").distinct())
    key, lines, at = (unused(docs, name) for name in ("key", "lines", "places"))
    places = shared.groupBy(F.col("key").alias(key)).agg(F.collect_list("at").alias(at))
    if shared.count() <= BROADCAST_ROWS:
        places = F.broadcast(places)

    split = docs.withColumns({key: F.xxhash64(F.col("text").cast("string")), lines: _lines(F.col("text").cast("string"))})
    split = split.drop("text")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), at)
    clean = F.col(at).isNotNull() & F.exists(kept, lambda i: F.trim(F.col(lines)[i]) != "")
    text = F.array_join(F.when(clean, F.transform(kept, lambda i: F.col(lines)[i])).otherwise(F.col(lines)), "\n")
    columns = [text.alias("text") if name == "text" else F.col(f"`{name}`") for name in docs.columns]
    return split.join(places, key, "left").select(*columns, F.when(clean, F.size(at)).otherwise(0).alias("lines_removed"))
