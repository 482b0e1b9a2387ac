"""Ranked search for words in documents, over an index that is built once.

The index divides the documents into shards of bounded size. In a shard, each word has a list
of the documents that hold it, cut into blocks of documents; a posting takes two bytes. A
block names its largest word count and its shortest document, and so the most that the word
can add to any of its documents. A search reads the lists of the most telling words until the
others together cannot lift a new document into the result. Of the other lists it only
unpacks blocks that hold documents which may still get there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.llm.frames import on_workers
from tripflow.llm.words import ALPHANUMERIC, hash_words, text_slices

#: A shard is closed once it has so many postings; a longer document is a shard of its own.
SHARD_POSTINGS = 1_000_000
#: Documents of a block, whose places in it take one byte.
BLOCK = 256
#: Queries that are answered in one pass over the index.
QUERIES = 5_000

Batches = Iterator[pa.RecordBatch]

#: The arrays of a shard: its documents and their sizes in words; the words' hashes, and where
#: the blocks of each begin; per block its number, where its postings begin, and the bounds;
#: per posting the document's place in the block and the word's count, 255 for those that are
#: listed apart with their counts.
_LAYOUT = {
    "docs": "<i8", "sizes": "<i8", "words": "<u8", "word_blocks": "<i8", "blocks": "<i4", "begins": "<i8", "most": "<i4",
    "shortest": "<i8", "places": "u1", "counts": "u1", "apart": "<i8", "apart_counts": "<i8",
}
_INDEX = ", ".join(f"{name} binary" for name in _LAYOUT)


def _starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return np.flatnonzero(new)


def _shard(docs: list[np.ndarray], sizes: list[np.ndarray], postings: list[tuple[np.ndarray, ...]]) -> dict[str, np.ndarray]:
    """The arrays of a shard, from the word, the document's place and the count of each posting."""
    size = np.concatenate(sizes)
    words, places, counts = (np.concatenate(part) for part in zip(*postings, strict=True))
    order = np.argsort(words, kind="stable")  # documents stay in order
    words, places, counts = words[order], places[order], counts[order]
    first = _starts(words)
    block = places // BLOCK
    begins = np.union1d(first, _starts(block))
    big = np.flatnonzero(counts >= 255)
    return {
        "docs": np.concatenate(docs), "sizes": size, "words": words[first], "word_blocks": np.searchsorted(begins, np.append(first, len(words))),
        "blocks": block[begins], "begins": np.append(begins, len(words)),
        "most": np.maximum.reduceat(counts, begins) if len(begins) else counts, "shortest": np.minimum.reduceat(size[places], begins) if len(begins) else counts,
        "places": places % BLOCK, "counts": np.minimum(counts, 255), "apart": big, "apart_counts": counts[big],
    }


def _indexed(batches: Batches) -> Batches:
    docs, sizes, postings, held, total = [], [], [], 0, 0

    def made() -> pa.RecordBatch:
        arrays = _shard(docs, sizes, postings)
        return pa.RecordBatch.from_arrays([pa.array([arrays[name].astype(kind).tobytes()], pa.binary()) for name, kind in _LAYOUT.items()], list(_LAYOUT))

    for batch in batches:
        for first, data, offsets in text_slices(batch.column(1)):
            words = hash_words(data, offsets, ALPHANUMERIC)
            owners = words.owners()
            order = np.lexsort((words.hashes, owners))
            hashes, owners = words.hashes[order], owners[order]
            begins = np.union1d(_starts(hashes), _starts(owners))
            postings.append((hashes[begins], owners[begins] + held, np.diff(np.append(begins, len(hashes)))))
            docs.append(batch.column(0).slice(first, len(offsets) - 1).to_numpy())
            sizes.append(words.counts())
            held, total = held + len(docs[-1]), total + len(begins)
            if total >= SHARD_POSTINGS:
                yield made()
                docs, sizes, postings, held, total = [], [], [], 0, 0
    if held:
        yield made()


def index_documents(docs: DataFrame) -> DataFrame:
    """The index of all texts, one row for each shard. Store it to search it several times.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are runs of letters
    and digits with case ignored in A-Z. NULL and empty texts have no words and are never
    found. Rows without an id are left out; rows that repeat an id are documents of their own.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_indexed, _INDEX)


def _read(batches: Batches) -> Iterator[dict[str, np.ndarray]]:
    for batch in batches:
        for i in range(len(batch)):
            yield {name: np.frombuffer(column[i].as_buffer(), kind) for column, (name, kind) in zip(batch.columns, _LAYOUT.items(), strict=True)}


def _known(shard: dict[str, np.ndarray], words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words are in the shard, and whether they are there."""
    at = np.searchsorted(shard["words"], words)
    at[at == len(shard["words"])] = 0
    return at, (shard["words"][at] == words) if len(shard["words"]) else np.zeros(len(words), bool)


class _Scores:
    """What each word adds to a document: rare words more, repeats and long documents less."""

    def __init__(self, docs: int, words: int, holding: np.ndarray):
        self.docs, self.words = docs, words
        self.weights = np.array([int(1000 * log((2 * docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    def parts(self, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The share of a word's weight, in millionths, by its count and the document's size."""
        length = 75 + 25 * sizes * self.docs // self.words
        return 1_000_000_000 * counts // (1000 * counts + 12 * length)


def _postings(shard: dict[str, np.ndarray], begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of the documents in these blocks, and the word's count in each."""
    low, high = shard["begins"][begin], shard["begins"][end]
    places = shard["places"][low:high] + np.repeat(shard["blocks"][begin:end].astype(np.int64) * BLOCK, np.diff(shard["begins"][begin : end + 1]))
    counts = shard["counts"][low:high].astype(np.int64)
    if (counts == 255).any():
        apart = slice(*np.searchsorted(shard["apart"], [low, high]))
        counts[shard["apart"][apart] - low] = shard["apart_counts"][apart]
    return places, counts


def _best(docs: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((docs, -scores))[:k]
    return docs[order], scores[order]


def _search(shard: dict[str, np.ndarray], scores: _Scores, query: tuple[np.ndarray, np.ndarray], at: np.ndarray, found: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``k`` documents of those found before and those of a shard."""
    words, times = query
    words, times = words[found[words]], times[found[words]]
    if not len(words):
        return best
    numbers, weights = at[words], scores.weights[words] * times
    blocks = -(-len(shard["docs"]) // BLOCK)
    begins, ends = shard["word_blocks"][numbers], shard["word_blocks"][numbers + 1]
    bounds = np.zeros((len(numbers), blocks), np.int64)  # the most that a word adds in a block
    for i, (begin, end) in enumerate(zip(begins, ends, strict=True)):
        bounds[i, shard["blocks"][begin:end]] = weights[i] * scores.parts(shard["most"][begin:end].astype(np.int64), shard["shortest"][begin:end])
    tops = bounds.max(axis=1)
    order = np.argsort(-tops, kind="stable")
    left = np.append(np.cumsum(tops[order][::-1])[::-1], 0)  # the most that all words from one on add
    least = best[1][-1] if len(best[1]) == k else 0

    def add(i: int, begin: int, end: int) -> None:
        places, counts = _postings(shard, begin, end)
        sums[places] += weights[i] * scores.parts(counts, shard["sizes"][places])

    def threshold(places: np.ndarray) -> int:
        return max(least, int(np.partition(sums[places], -k)[-k])) if len(places) >= k else least

    sums = np.zeros(len(shard["docs"]), np.int64)
    read = 0
    while read < len(order) and left[read] >= least:
        add(order[read], begins[order[read]], ends[order[read]])
        read += 1
        least = threshold(np.flatnonzero(sums))
    places = np.flatnonzero(sums)
    for step in range(read, len(order) + 1):
        # Documents in whose blocks the other words cannot add enough are left out.
        most = bounds[order[step:]].sum(axis=0)
        places = places[sums[places] + most[places // BLOCK] >= least]
        if step == len(order) or not len(places):
            break
        i = order[step]
        own = np.arange(begins[i], ends[i])
        for j in own[np.isin(shard["blocks"][own], places // BLOCK)]:
            add(i, j, j + 1)
        least = threshold(places)
    return _best(np.concatenate([best[0], shard["docs"][places]]), np.concatenate([best[1], sums[places]]), k)


def search(index: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents for each query: ``query_id, rank, doc_id, score``.

    ``index`` comes from ``index_documents``; ``queries`` has ``query_id`` and ``text``. Each
    word of a query adds to a document's score, repeats included. Documents of equal scores
    are ranked by their ids, and those with a score of 0 are not found, so that a query
    can have fewer than ``k`` rows, or none if it has no words.

    Rows that repeat a query's id are one query of all their texts. Rows without an id are left out.
    """
    known = queries.where("query_id is not null").select("query_id", F.col("text").cast("string").alias("text"))
    texts = known.groupBy("query_id").agg(F.array_join(F.sort_array(F.collect_set("text")), "\n").alias("text"))
    results, rows = None, texts.toLocalIterator()
    while some := list(islice(rows, QUERIES)):
        result = _answers(index, [row["text"].encode() for row in some], k)
        ids = index.sparkSession.createDataFrame([(i, row["query_id"]) for i, row in enumerate(some)], T.StructType([T.StructField("query", T.IntegerType()), texts.schema["query_id"]]))
        result = result.join(F.broadcast(ids), "query").select("query_id", "rank", "doc_id", "score")
        results = result if results is None else results.union(result)
    if results is None:
        return texts.select("query_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    return results


def _answers(index: DataFrame, texts: list[bytes], k: int) -> DataFrame:
    """The best documents for each of these texts: ``query, rank, doc_id, score``."""
    hashed = hash_words(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]), ALPHANUMERIC)
    words, numbers = np.unique(hashed.hashes, return_inverse=True)
    asked = [np.unique(numbers[a:b], return_counts=True) for a, b in zip(hashed.bounds[:-1], hashed.bounds[1:], strict=True)]

    def counted(batches: Batches) -> Batches:
        docs, total, holding = 0, 0, np.zeros(len(words), np.int64)
        for shard in _read(batches):
            docs, total = docs + int((shard["sizes"] > 0).sum()), total + int(shard["sizes"].sum())
            at, found = _known(shard, words)
            ends = shard["begins"][shard["word_blocks"]]
            holding[found] += ends[at[found] + 1] - ends[at[found]]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-2, len(words))), pa.array(np.concatenate([[docs, total], holding]))], ["word", "docs"])

    counts = dict(index.mapInArrow(counted, "word long, docs long").groupBy("word").agg(F.sum("docs")).collect())
    holding = np.array([counts.get(i, 0) for i in range(len(words))], np.int64)
    shared = on_workers(index.sparkSession, lambda *parts: (_Scores(*parts[:3]), *parts[3:]), counts.get(-2, 0), counts.get(-1, 0), holding, words, asked)

    def answered(batches: Batches) -> Batches:
        scores, words, asked = shared()
        none = np.empty(0, np.int64)
        best = [(none, none)] * len(asked)
        for shard in _read(batches):
            at, found = _known(shard, words)
            best = [_search(shard, scores, query, at, found, own, k) for query, own in zip(asked, best, strict=True)]
        for i, (docs, sums) in enumerate(best):
            if len(docs):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(docs), i, np.int32)), pa.array(docs), pa.array(sums)], ["query", "doc_id", "score"])

    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    found = index.mapInArrow(answered, "query int, doc_id long, score long")
    return found.withColumn("rank", place).where(F.col("rank") <= k)
