"""Near-duplicate documents by min-max hashing.

Each document is the set of its distinct word shingles. A hash function orders all
shingles; the smallest and the largest of a set are both kept, so that one evaluation per
shingle gives two signature values. Signature values are banded: documents that agree in a
whole band are candidates, and candidates are confirmed on their full sets.

Equal sets are first reduced to one representative. In a band's bucket each document is
compared with one centre, and then with a member of the bucket's largest component, which
joins most of a group of copies at linear cost. After that only documents of a bucket that are
still in different components are compared with each other, which finds the remaining links
without listing the pairs inside a group.
Each set has a bitmap of parities, whose differing bits bound from below how many shingles
two sets do not share; pairs that cannot be similar by this bound never leave the bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.components import components
from tripflow.llm.frames import cut, hinted
from tripflow.llm.words import SPACED, Words, distinct, hash_words, mix, shingles, text_slices

SHINGLE_WORDS = 5
#: Two texts of similarity 0.75 share no band with a probability of 2 in 100,000.
BANDS, BAND_ROWS = 56, 6
#: Texts are linked from this similarity in per cent.
SIMILAR = 75

_FACTORS = mix(np.arange(1, BANDS * BAND_ROWS // 2 + 1, dtype=np.uint64)) | np.uint64(1)
#: Words of 64 bits in a set's bitmap.
MARK_WORDS = 16
#: Shingles are compared by their first 40 bits when candidates are confirmed.
_KEPT_BYTES = 5


def _text_sets(column: pa.Array) -> Iterator[tuple[int, Words]]:
    for first, data, offsets in text_slices(column):
        yield first, distinct(shingles(hash_words(data, offsets, SPACED), SHINGLE_WORDS))


def _bands(sets: Words) -> np.ndarray:
    """One hash per band for each set, none of which may be empty."""
    starts = sets.bounds[:-1]
    bands = np.zeros((len(starts), BANDS), np.uint64)
    per_band = BAND_ROWS // 2
    for i, factor in enumerate(_FACTORS):
        order = sets.hashes * factor
        band = bands[:, i // per_band]
        for ends in (np.minimum, np.maximum):
            band *= np.uint64(0x9E3779B97F4A7C15)
            band += mix(ends.reduceat(order, starts))
    return mix(bands + np.arange(BANDS, dtype=np.uint64))


def _marks(sets: Words) -> np.ndarray:
    """A bitmap per set, none of which may be empty: each bit tells whether an odd number of shingles fall on it."""
    places = mix(sets.hashes + np.uint64(2))
    words, bits = places % np.uint64(MARK_WORDS), np.uint64(1) << (places >> np.uint64(58))
    marks = np.empty((len(sets.bounds) - 1, MARK_WORDS), np.uint64)
    for i in range(MARK_WORDS):
        marks[:, i] = np.bitwise_xor.reduceat(np.where(words == i, bits, np.uint64(0)), sets.bounds[:-1])
    return marks


def _lists(rows: np.ndarray, full: np.ndarray) -> pa.ListArray:
    """The rows as lists for the sets that are ``full``, and empty lists for the others."""
    ends = np.concatenate([[0], np.cumsum(full * rows.shape[1])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel().view(np.int64)))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, sets in _text_sets(batch.column(1)):
            counts = sets.counts()
            full = counts > 0
            key = np.zeros((2, len(counts)), np.uint64)
            bands, marks = np.zeros((0, BANDS), np.uint64), np.zeros((0, MARK_WORDS), np.uint64)
            if full.any():
                some = Words(sets.hashes, np.append(sets.bounds[:-1][full], sets.bounds[-1]))
                key[0, full] = np.add.reduceat(mix(some.hashes), some.bounds[:-1])
                key[1, full] = np.add.reduceat(mix(some.hashes + np.uint64(1)), some.bounds[:-1])
                bands, marks = _bands(some), _marks(some)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, len(counts)),
                    pa.array(counts, pa.int64()),
                    pa.array(key[0].view(np.int64)),
                    pa.array(key[1].view(np.int64)),
                    _lists(bands, full),
                    _lists(marks, full),
                ],
                ["doc_id", "n_shingles", "set_key", "set_check", "bands", "marks"],
            )


def _packed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, sets in _text_sets(batch.column(1)):
            big_endian = sets.hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :_KEPT_BYTES]
            data = np.ascontiguousarray(big_endian).tobytes()
            packed = pa.Array.from_buffers(
                pa.binary(), len(sets.counts()), [None, pa.py_buffer((sets.bounds * _KEPT_BYTES).astype(np.int32)), pa.py_buffer(data)]
            )
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(packed)), packed], ["doc_id", "shingles"])


def _unpack(value: pa.Scalar) -> np.ndarray:
    data = np.frombuffer(value.as_buffer(), np.uint8).reshape(-1, _KEPT_BYTES)
    wide = np.zeros((len(data), 8), np.uint8)
    wide[:, :_KEPT_BYTES] = data
    return wide.view(">u8").ravel().astype(np.uint64)


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs ``(a, b)`` whose sets reach the similarity."""
    for batch in batches:
        linked, last, a = [], None, None
        for of_a, of_b in zip(batch.column(2), batch.column(3), strict=True):
            if last is None or not of_a.equals(last):
                last, a = of_a, _unpack(of_a)
            b = _unpack(of_b)
            small, large = sorted((len(a), len(b)))
            if 100 * small < SIMILAR * large:
                linked.append(False)
                continue
            both = len(np.intersect1d(a, b, assume_unique=True))
            linked.append(100 * both >= SIMILAR * (len(a) + len(b) - both))
        yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))


def _may_be_similar() -> Column:
    """Whether the sets of ``a`` and ``b`` can reach the similarity, by their sizes and bitmaps."""
    differing = sum(F.bit_count(F.col("a_marks")[i].bitwiseXOR(F.col("b_marks")[i])) for i in range(MARK_WORDS))
    unshared = F.greatest(differing.cast("long"), F.abs(F.col("a_size") - F.col("b_size")))
    both = F.col("a_size") + F.col("b_size")
    return 100 * (both - unshared) >= SIMILAR * (both + unshared)


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs ``(a, b)`` that are similar."""
    with_b = pairs.join(sets.toDF("b", "b_set"), "b")
    with_both = with_b.join(sets.toDF("a", "a_set"), "a").select("a", "b", "a_set", "b_set")
    return with_both.mapInArrow(_similar, "a long, b long")


def _placed(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """The component of each document in each bucket: ``band, doc, label``."""
    found = buckets.join(labels.withColumnRenamed("node", "doc"), "doc", "left")
    return cut(found.select("band", "doc", F.coalesce("label", "doc").alias("label")))


def _open_buckets(placed: DataFrame, classes: DataFrame) -> DataFrame:
    """The buckets with several components; ``main`` is the largest one."""
    sizes = placed.groupBy("band", "label").count()
    main = sizes.groupBy("band").agg(F.max_by("label", F.struct("count", "label")).alias("main"), F.count("*").alias("labels")).where("labels > 1")
    found = placed.join(main.select("band", "main"), "band").join(classes.select("doc", "n_shingles", "marks"), "doc")
    return cut(found.select("band", "main", "doc", "label", "n_shingles", "marks"))


def _strays(open_buckets: DataFrame) -> DataFrame:
    return open_buckets.where("label <> main").drop("main").toDF("band", "b", "b_label", "b_size", "b_marks")


def _pairs_with_member(placed: DataFrame, classes: DataFrame) -> DataFrame:
    """Each document outside a bucket's main component with one member of that, chosen by bucket.

    A document shares many buckets with a large group of similar texts, so it meets many of its
    members, at a cost that grows with the buckets and not with the pairs in them.
    """
    found = _open_buckets(placed, classes)
    member = found.where("label = main").groupBy("band").agg(F.min_by(F.struct("doc", "n_shingles", "marks"), F.xxhash64("band", "doc")).alias("m"))
    members = member.select("band", "m.*").toDF("band", "a", "a_size", "a_marks")
    return _strays(found).join(members, "band").where(_may_be_similar()).select("a", "b")


def _pairs_across(placed: DataFrame, classes: DataFrame) -> DataFrame:
    """All pairs of a bucket that are in different components."""
    found = _open_buckets(placed, classes)
    others = found.toDF("band", "main", "a", "a_label", "a_size", "a_marks")
    return _strays(found).join(others, "band").where("a_label <> b_label and (a_label = main or a < b)").where(_may_be_similar()).select("a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of near-duplicate documents: ``doc_id, n_shingles, component_id, kept``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words end at white
    space, and case is ignored in A-Z. ``n_shingles`` is the size of a document's set of
    five-word shingles (a shorter text is one shingle). ``component_id`` is the smallest id
    reachable through links of similarity 0.75 or more, and the document with that id is
    ``kept``.

    There is one row per input row. NULL and empty texts have no shingles and are linked
    with nothing. Rows that repeat an id count as one document. A row without an id takes
    the component of an equal text, else NULL, and is kept only in the latter case.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = cut(
        texts.mapInArrow(_sketches, "doc_id long, n_shingles long, set_key long, set_check long, bands array<long>, marks array<long>")
    )
    same_set = ["set_key", "set_check", "n_shingles"]
    classes = (
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*same_set)
        .agg(F.min("doc_id").alias("doc"), F.first("bands").alias("bands"), F.first("marks").alias("marks"))
    )
    in_band = cut(classes.select("doc", F.explode("bands").alias("band")))
    shared = in_band.groupBy("band").agg(F.count("*").alias("size"), F.min("doc").alias("centre")).where("size > 1")
    buckets = cut(in_band.join(shared.select("band", "centre"), "band"))

    mates = cut(buckets.select(F.col("doc").alias("doc_id")).distinct())
    sets = cut(texts.join(hinted(mates), "doc_id", "left_semi").mapInArrow(_packed_sets, "doc_id long, shingles binary"))

    # Compare each document with the centre that it shares most bands with.
    nearest = buckets.where("doc <> centre").groupBy("doc", "centre").count().groupBy("doc").agg(F.max_by("centre", "count").alias("centre"))
    links = cut(_confirmed(nearest.select(F.col("centre").alias("a"), F.col("doc").alias("b")), sets))
    labels = components(links)

    # Compare what is left outside a bucket's main component with one member of it, another in each bucket.
    placed = _placed(buckets, labels)
    links = cut(links.union(_confirmed(_pairs_with_member(placed, classes).distinct(), sets)))
    labels = components(links)

    # Compare what shares a bucket, but no component yet.
    more = _confirmed(_pairs_across(_placed(buckets, labels), classes).distinct(), sets)
    labels = components(links.union(more))

    found = classes.select(*same_set, "doc").join(labels.withColumnRenamed("node", "doc"), "doc", "left")
    found = found.select(*same_set, F.coalesce("label", "doc").alias("component"))
    # Texts without shingles match no class; their ids spread them over the partitions.
    keyed = sketches.drop("bands", "marks").withColumn("set_key", F.when(F.col("n_shingles") > 0, F.col("set_key")).otherwise(F.xxhash64("doc_id")))
    component = F.coalesce("component", "doc_id")
    return keyed.join(found, same_set, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.col("component").isNull()).alias("kept")
    )
