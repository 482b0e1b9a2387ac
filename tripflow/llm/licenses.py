"""License notices in documents, found by MinHash over overlapping windows of text.

Templates and documents are read in windows of word shingles, and a window is known by its
smallest shingle under each of several orders; each order is a band of one row. Documents
and templates that agree in a band meet, and the template's shingles are then looked up in
the text around the window.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.frames import BROADCAST_ROWS, cut, hinted
from tripflow.llm.license_texts import TEXTS

SHINGLE_WORDS = 3
#: Shingles in a window, from one window of a document to the next, and bands. Short templates:
#: a notice of three shingles lies in a window of four; they share one of five smallest with
#: probability 0.999. Long ones hold several whole windows, each of which can meet.
SHORT, LONG = (4, 2, 5), (8, 4, 2)
#: Templates of so many shingles are long.
LONG_SHINGLES = 24
#: The share of a template's distinct shingles that a text must contain.
CONTAINED = 0.8

_ORDERS = [int(x) for x in np.random.default_rng(4).integers(-(2**63), 2**63 - 1, SHORT[2] + LONG[2])]


def _once(df: DataFrame, name: str, column: Column) -> DataFrame:
    """``df`` with a column that is computed once per row, however often it is used.

    Spark would otherwise copy the expression into each function that refers to it.
    """
    return df.select("*", F.explode(F.array(column)).alias(name))


def _shingled(texts: DataFrame) -> DataFrame:
    """``texts`` of three words and more, with the hashes of their word shingles in place of the text."""
    words = F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "")
    rows = _once(texts.where("text is not null"), "words", words).where(F.size("words") >= SHINGLE_WORDS)
    w = F.col("words")
    starts = F.sequence(F.lit(0), F.size(w) - SHINGLE_WORDS)
    return _once(rows, "shingles", F.transform(starts, lambda i: F.xxhash64(*[w[i + j] for j in range(SHINGLE_WORDS)]))).drop("words", "text")


def _windows(long: bool, stride: int = 0, known: dict[int, list[int]] | None = None) -> Column:
    """The smallest shingle of each window under each order: an array of ``band, start, value``.

    With ``known`` values of each band, only windows that have one of these.
    """
    length, usual, _ = LONG if long else SHORT
    stride = stride or usual
    last = F.greatest(F.lit(0), F.size("shingles") - (length - stride + 1))

    def band(number: int) -> Column:
        def smallest(start: Column) -> Column:  # shingles beyond the end are NULL
            return F.least(*[F.get("shingles", start + i).bitwiseXOR(F.lit(_ORDERS[number])) for i in range(length)])

        starts = F.sequence(F.lit(0), last, F.lit(stride))
        if known is not None:
            starts = F.filter(starts, lambda start: smallest(start).isin(known.get(number, [])))
        return F.transform(starts, lambda start: F.struct(F.lit(number).alias("band"), start.alias("start"), smallest(start).alias("value")))

    return F.concat(*[band(number) for number in (range(SHORT[2], len(_ORDERS)) if long else range(SHORT[2]))])


def _told_apart(templates: DataFrame) -> DataFrame:
    """The templates with ``telling``: what each has that similar ones of other licenses lack.

    Versions of a license differ in a word or two, so a text that contains four fifths of one
    template contains as much of its relatives.
    """
    others = F.broadcast(templates.select(F.col("license").alias("_license"), F.col("template").alias("_template")))
    similar = F.size(F.array_intersect("template", "_template")) >= CONTAINED * F.size("template")
    pairs = templates.join(others, (F.col("license") != F.col("_license")) & similar, "left")
    return pairs.groupBy("license", "shingles", "template").agg(F.collect_set(F.array_except("template", "_template")).alias("telling"))


def notices(spark: SparkSession) -> DataFrame:
    """The usual texts, file headers and notices of common licenses as templates: ``license, text``."""
    return spark.createDataFrame([(license, text) for license, texts in TEXTS.items() for text in texts], "license string, text string")


def scan_licenses(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """The licenses whose templates a document contains: ``doc_id, licenses``.

    ``docs`` has ``doc_id`` and ``text``, ``templates`` has ``license`` and ``text``; other
    columns are ignored. Words are runs of letters and digits in any case. A template is
    contained if four fifths of its three-word shingles stand close together in the text, and
    as many of those that tell it from a similar template of another license.
    ``licenses`` is sorted and lists each once.

    There is one row per input row. NULL and empty texts contain nothing, and neither does
    anything match templates of fewer than three words.
    """
    wanted = _shingled(templates.select("license", F.col("text").cast("string").alias("text")))
    wanted = _told_apart(cut(wanted.withColumn("template", F.array_distinct("shingles"))))
    window = F.when(F.size("shingles") >= LONG_SHINGLES, _windows(True, 1)).otherwise(_windows(False, 1))
    bands = wanted.select("license", "template", "telling", F.explode(window).alias("window"))
    bands = cut(bands.select("license", "template", "telling", "window.band", "window.value").distinct())
    values = bands.select("band", "value").distinct()
    known = None
    if values.count() <= BROADCAST_ROWS // 100:  # so few that other windows can be left out at once
        known = {row["band"]: row["values"] for row in values.groupBy("band").agg(F.collect_list("value").alias("values")).collect()}

    texts = docs.select("doc_id", F.xxhash64("text").alias("key"), F.col("text").cast("string").alias("text"))
    windows = F.concat(_windows(False, known=known), _windows(True, known=known))
    met = _shingled(texts).select("key", "shingles", F.inline(windows)).join(hinted(bands), ["band", "value"])
    size = F.size("template")
    around = F.slice("shingles", F.greatest(F.lit(1), F.col("start") + 1 - size), LONG[0] + 2 * size)

    def holds(part: Column) -> Column:
        return F.size(F.array_intersect(part, around)) >= CONTAINED * F.size(part)

    contained = holds(F.col("template")) & F.forall("telling", holds)
    found = cut(met.where(contained).select("key", "license").distinct())
    licenses = found.groupBy("key").agg(F.sort_array(F.collect_set("license")).alias("licenses"))
    if found.count() <= BROADCAST_ROWS:
        licenses = F.broadcast(licenses)
    return texts.select("doc_id", "key").join(licenses, "key", "left").select("doc_id", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"))
