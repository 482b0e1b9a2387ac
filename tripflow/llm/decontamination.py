"""Benchmark passages in training documents, found by winnowing.

A window of benchmark words is represented by the smallest hash of the shorter word runs in
it. A document that holds the window has the same smallest hash there, so joining these
fingerprints misses no shared window. Neighbouring windows mostly share their fingerprint,
which keeps them few. Documents with a common fingerprint are then matched window by window,
and overlapping windows extend each other to whole passages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.frames import cut, hinted
from tripflow.llm.words import ALPHANUMERIC, hash_words, runs, text_slices, winnowed

#: Words in a window of a benchmark item.
WINDOW_WORDS = 10

Batches = Iterator[pa.RecordBatch]


def _windows(sizes: list[int] | None) -> Callable[[Batches], Batches]:
    """Every window of each text ``(id, key, text)``; without sizes, of a benchmark item's size."""

    def rows(batches: Batches) -> Batches:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(2)):
                words = hash_words(data, offsets, ALPHANUMERIC)
                owner, counts = words.owners(), words.counts()
                for size in sizes or range(1, WINDOW_WORDS + 1):
                    hashes, whole = runs(words, size)
                    if not sizes:
                        whole &= np.minimum(counts, WINDOW_WORDS)[owner] == size
                    at = np.flatnonzero(whole)
                    prints = winnowed(words, size)[0][at] if not sizes else hashes[at]
                    texts = pa.array(first + owner[at])
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(texts),
                            batch.column(1).take(texts),
                            pa.array(at - words.bounds[owner[at]], pa.int64()),
                            pa.array(np.full(len(at), size), pa.int64()),
                            pa.array(hashes[at].view(np.int64)),
                            pa.array(prints.view(np.int64)),
                        ],
                        ["id", "key", "start", "size", "window", "print"],
                    )

    return rows


def _fingerprints(sizes: list[int]) -> Callable[[Batches], Batches]:
    """The number of words and the distinct neighbouring fingerprints of each text."""

    def rows(batches: Batches) -> Batches:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(2)):
                words = hash_words(data, offsets, ALPHANUMERIC)
                owner, found = words.owners(), []
                for size in sizes:
                    prints, whole = winnowed(words, size)
                    at = np.flatnonzero(whole)
                    new = np.ones(len(at), bool)
                    new[1:] = (prints[at[1:]] != prints[at[:-1]]) | (owner[at[1:]] != owner[at[:-1]])
                    found.append((owner[at[new]], prints[at[new]]))
                owners = np.concatenate([x[0] for x in found]) if found else np.empty(0, np.int64)
                order = np.argsort(owners, kind="stable")
                prints = np.concatenate([x[1] for x in found])[order] if found else np.empty(0, np.uint64)
                ends = np.searchsorted(owners[order], np.arange(len(offsets))).astype(np.int32)
                n = len(offsets) - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, n),
                        batch.column(1).slice(first, n),
                        pa.array(words.counts(), pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(prints.view(np.int64))),
                    ],
                    ["id", "key", "n_words", "prints"],
                )

    return rows


def _keyed(table: DataFrame, id_column: str) -> DataFrame:
    text = F.col("text").cast("string")
    return table.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text).alias("key"), text.alias("text"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What each document shares with benchmark items: ``doc_id, n_words, n_hit, items``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other
    columns are ignored. Words are runs of letters and digits, with case ignored in A-Z.
    A window is ten consecutive words of an item, or all words of a shorter item. ``n_hit``
    counts the document's words inside any window, and ``items`` lists the ids of the items
    with such windows as sorted strings.

    There is one row per input row, also for repeated ids. NULL and empty texts have no words
    and no hits. Windows of items without an id count as hits but are not listed. An empty
    benchmark hits nothing.
    """
    wanted = cut(
        _keyed(benchmark, "item_id").mapInArrow(
            _windows(None), "id long, key long, start long, size long, window long, print long"
        )
    )
    sizes = sorted(row["size"] for row in wanted.select("size").distinct().collect())  # ten at most
    texts = _keyed(docs, "doc_id")
    known_prints = hinted(cut(wanted.select("print", F.lit(1).alias("known")).distinct()))
    document = ["row", "id", "key"]
    seen = cut(
        texts.mapInArrow(_fingerprints(sizes), "id long, key long, n_words long, prints array<long>")
        .withColumn("row", F.monotonically_increasing_id())
        .select(*document, "n_words", F.explode_outer("prints").alias("print"))
        .join(known_prints, "print", "left")
        .groupBy(*document)
        .agg(F.max("n_words").alias("n_words"), F.count("known").alias("n_prints"))
    )

    suspects = cut(seen.where("n_prints > 0").select("id", "key").distinct())
    both = ["id", "key"]
    same = [F.col("t.id").eqNullSafe(F.col("s.id")), F.col("t.key") == F.col("s.key")]
    windows = hinted(cut(wanted.select("size", "window").distinct()))
    hits = cut(
        texts.alias("t")
        .join(hinted(suspects).alias("s"), same, "left_semi")
        .mapInArrow(_windows(sizes or [WINDOW_WORDS]), "id long, key long, start long, size long, window long, print long")
        .drop("print")
        .join(windows, ["size", "window"])
        .distinct()
    )
    earlier = Window.partitionBy(*both).orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max(F.col("start") + F.col("size")).over(earlier), F.lit(0))
    new_words = F.greatest(F.lit(0), F.col("start") + F.col("size") - F.greatest("start", reached))
    n_hit = hits.select(*both, new_words.alias("new")).groupBy(*both).agg(F.sum("new").alias("n_hit"))
    items = (
        hits.select(*both, "size", "window")
        .distinct()
        .join(wanted.select("size", "window", F.col("id").alias("item")).distinct(), ["size", "window"])
        .groupBy(*both)
        .agg(F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("items"))
    )
    found = n_hit.join(items, [n_hit["id"].eqNullSafe(items["id"]), n_hit["key"] == items["key"]]).select(
        n_hit["id"], n_hit["key"], "n_hit", "items"
    )
    return (
        seen.alias("t")
        .join(hinted(cut(found)).alias("s"), same, "left")
        .select(
            F.col("t.id").alias("doc_id"),
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )
