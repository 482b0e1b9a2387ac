"""Text quality as perplexity under an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model over the bytes of UTF-8 text. Its
counts cover all trusted text and are joined order by order, each order's probabilities
with those of the order below. For scoring, the table is divided by context into shards of
bounded size; all documents meet one shard after another, and the parts of a document's
score are added up. A document is rejected if its perplexity is beyond what is usual for
trusted text in its language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.frames import cut, hinted, on_workers
from tripflow.llm.words import mix, text_slices

ORDER = 5
#: Most n-grams of a shard.
SHARD_ROWS = 2_000_000
#: The perplexity below which this share of a language's trusted documents lie, times the
#: margin, is the most that a document may have.
QUANTILE, MARGIN = 0.98, 1.1
#: Scores start from so many bytes of the language's usual perplexity, so that a few odd
#: bytes do not condemn a short text.
PRIOR_BYTES = 40
#: Distinct n-grams that a task collects before it passes them on.
HELD_GRAMS = 1_000_000

Batches = Iterator[pa.RecordBatch]
_SLOTS = 1 << 22


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte, itself and the four before it as one number; a text follows zeros."""
    padding = ORDER - 1
    texts = len(offsets) - 1
    at = np.arange(len(data)) + np.repeat(np.arange(1, texts + 1) * padding, np.diff(offsets))
    padded = np.zeros(len(data) + texts * padding + 1, np.int64)
    padded[at] = data
    grams = padded.copy()
    for back in range(1, ORDER):
        grams[back:] |= padded[:-back] << (8 * back)
    return grams[at]


def _counted(batches: Batches) -> Batches:
    """The n-grams of all texts of a task, with their counts."""

    def table(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        grams, which = np.unique(np.concatenate([x[0] for x in parts]), return_inverse=True)
        return grams, np.bincount(which, np.concatenate([x[1] for x in parts]), len(grams)).astype(np.int64)

    parts: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        for _, data, offsets in text_slices(batch.column(0)):
            parts.append(np.unique(_grams(data, offsets), return_counts=True))
            if sum(len(x[0]) for x in parts) > HELD_GRAMS:
                parts = [table(parts)]
                if len(parts[0][0]) > HELD_GRAMS // 2:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, parts.pop())], ["gram", "count"])
    if parts:
        yield pa.RecordBatch.from_arrays([*map(pa.array, table(parts))], ["gram", "count"])


def train(trusted: DataFrame) -> DataFrame:
    """The model of the texts in ``text``: ``size, gram, p, rest``.

    ``p`` is the logarithm of the probability of the n-gram's last byte after the others.
    ``rest`` is the logarithm of the share that is left to shorter contexts after the whole
    n-gram, NULL if nothing followed it.
    """
    counts = cut(trusted.select("text").mapInArrow(_counted, "gram long, count long").groupBy("gram").agg(F.sum("count").alias("count")))
    orders = {ORDER: counts}
    for size in range(ORDER - 1, 0, -1):
        # A shorter n-gram counts once for each distinct byte before it.
        suffix = F.col("gram").bitwiseAND((1 << 8 * size) - 1).alias("gram")
        orders[size] = cut(orders[size + 1].groupBy(suffix).agg(F.count("*").alias("count")))
    lower = None
    rows = []
    for size in range(1, ORDER + 1):
        table = orders[size]
        n1, n2, n3, n4 = table.agg(*[F.count_if(F.col("count") == i) for i in (1, 2, 3, 4)]).first()
        share = n1 / (n1 + 2 * n2) if n1 else 0.5
        discounts = [i - (i + 1) * share * b / a if a else 0.5 * i for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        discounts = [min(max(d, 0.05), i - 0.05) for i, d in enumerate(discounts, 1)]
        discount = F.when(F.col("count") == 1, discounts[0]).when(F.col("count") == 2, discounts[1]).otherwise(discounts[2])
        table = table.withColumns({"context": F.shiftright("gram", 8), "discount": discount})
        contexts = table.groupBy("context").agg(F.sum("count").alias("total"), (F.sum("discount") / F.sum("count")).alias("left"))
        known = table.join(contexts, "context").withColumn("suffix", F.col("gram").bitwiseAND((1 << 8 * (size - 1)) - 1))
        if lower is None:
            known = known.withColumn("below", F.lit(1 / 256))
        else:
            known = known.join(lower.select(F.col("gram").alias("suffix"), F.col("p").alias("below")), "suffix")
        p = (F.col("count") - F.col("discount")) / F.col("total") + F.col("left") * F.col("below")
        lower = cut(known.select("gram", p.alias("p")))
        rows.append(lower.select(F.lit(size).alias("size"), "gram", F.log("p").alias("p"), F.lit(None).cast("double").alias("rest")))
        rows.append(contexts.select(F.lit(size - 1).alias("size"), F.col("context").alias("gram"), F.lit(None).cast("double").alias("p"), F.log("left").alias("rest")))
    model = rows[0]
    for more in rows[1:]:
        model = model.union(more)
    return cut(model.groupBy("size", "gram").agg(F.max("p").alias("p"), F.max("rest").alias("rest")))


class _Shard:
    """Part of a model, as sorted arrays for each size and a direct table for full n-grams."""

    def __init__(self, rows: pa.Table, number: int, shards: int):
        self.number, self.shards = number, shards
        self.sizes = []
        size = rows["size"].to_numpy()
        for n in range(ORDER + 1):
            own = rows.filter(pa.array(size == n)).sort_by("gram")
            self.sizes.append((own["gram"].to_numpy(), own["p"].to_numpy().astype(float), own["rest"].to_numpy().astype(float)))
        grams, p, _ = self.sizes[ORDER]
        order = np.argsort(p)  # where two share a slot, the likelier one has it
        self.keys, self.values = np.full(_SLOTS, -1, np.int64), np.zeros(_SLOTS, np.float32)
        slots = self.slot(grams[order])
        self.keys[slots], self.values[slots] = grams[order], p[order]
        # Of equal slots, keys and values may come from different rows only if numpy reorders writes.
        self.values[self.slot(self.keys[self.keys >= 0])] = p[np.searchsorted(grams, self.keys[self.keys >= 0])]

    @staticmethod
    def slot(grams: np.ndarray) -> np.ndarray:
        return (grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(42)).astype(np.int64)

    def _find(self, size: int, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = self.sizes[size][0]
        if not len(keys):
            return np.zeros(len(grams), np.int64), np.zeros(len(grams), bool)
        at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        return at, keys[at] == grams

    def score(self, grams: np.ndarray) -> np.ndarray:
        """The logarithms of the probabilities; 0 for n-grams of other shards."""
        slots = self.slot(grams)
        direct = self.keys[slots] == grams
        out = np.where(direct, self.values[slots], 0.0)
        open_ = np.flatnonzero(~direct & (_shard_of(grams >> 8, self.shards) == self.number))
        for size in range(ORDER, 0, -1):
            own = grams[open_] & ((1 << 8 * size) - 1)
            at, found = self._find(size, own)
            out[open_[found]] += self.sizes[size][1][at[found]]
            open_, own = open_[~found], own[~found]
            at, found = self._find(size - 1, own >> 8)
            out[open_[found]] += np.nan_to_num(self.sizes[size - 1][2][at[found]])
        out[open_] += np.log(1 / 256)
        return out


def _shard_of(contexts: np.ndarray, shards: int) -> np.ndarray:
    """Contexts are dealt out by their last two bytes, which all longer ones share."""
    return (mix(contexts & 0xFFFF) % np.uint64(shards)).astype(np.int64)


def _shards(model: DataFrame) -> list[Callable[[], _Shard]]:
    """The model in parts of bounded size, each with all n-grams of one or two bytes."""
    count = -(-model.count() // SHARD_ROWS) or 1

    def mine(number: int) -> Callable[[Batches], Batches]:
        def rows(batches: Batches) -> Batches:
            for batch in batches:
                size, gram = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                # A row serves as an n-gram by its context, and as a context by its own last bytes.
                # Full n-grams are no contexts: a second shard that had them would count them too.
                keep = (size <= 2) | (_shard_of(gram >> 8, count) == number) | (size < ORDER) & (_shard_of(gram, count) == number)
                yield batch.filter(pa.array(keep))

        return rows

    tables = (model.mapInArrow(mine(number), model.schema).toArrow() for number in range(count))
    return [on_workers(model.sparkSession, _Shard, table, number, count) for number, table in enumerate(tables)]


def score(docs: DataFrame, model: DataFrame) -> DataFrame:
    """The log-likelihood and size in bytes of each text: ``doc_id, key, loss, bytes``.

    Repeated rows give one row. ``key`` tells different texts of one id apart.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("key"), "text")
    parts = None
    shards = _shards(model)
    for shard in shards:

        def rows(batches: Batches, shard: Callable[[], _Shard] = shard) -> Batches:
            for batch in batches:
                for first, data, offsets in text_slices(batch.column(2)):
                    sums = np.concatenate([[0.0], np.cumsum(shard().score(_grams(data, offsets)))])[offsets]
                    n = len(offsets) - 1
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, n), batch.column(1).slice(first, n), pa.array(-np.diff(sums)), pa.array(np.diff(offsets))],
                        ["doc_id", "key", "loss", "bytes"],
                    )

        part = texts.mapInArrow(rows, "doc_id long, key long, loss double, bytes long")
        parts = part if parts is None else parts.union(part)
    # Repeated rows have equal parts; a text's parts from several shards add up.
    times = F.count("*") / len(shards)
    return parts.groupBy("doc_id", "key").agg((F.sum("loss") / times).alias("loss"), F.max("bytes").alias("bytes"))


def judge(docs: DataFrame, trusted_ids: DataFrame, quantile: float = QUANTILE, margin: float = MARGIN) -> DataFrame:
    """Perplexity and verdict of each document: ``doc_id, lang, key, perplexity, limit, accepted``.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; other columns are ignored. The model is
    trained on the texts of all documents in ``trusted_ids`` (``doc_id``). ``limit`` is the
    margin times the given quantile of the perplexities of the language's trusted documents.

    There is one row per distinct document; ``key`` is the ``xxhash64`` of its text. A NULL
    language counts as a language. Where a language has no trusted documents, the limit is
    that of all together; without any trusted text everything is accepted. NULL and empty
    texts have no perplexity and are accepted.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.coalesce("lang", F.lit("")).alias("lang"))
    ids = hinted(cut(trusted_ids.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()))
    scores = score(rows, train(rows.join(ids, "doc_id", "left_semi")))
    langs = rows.select("doc_id", F.xxhash64("text").alias("key"), "lang").distinct()
    same = [F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")), F.col("a.key") == F.col("b.key")]
    scored = cut(langs.alias("a").join(scores.alias("b"), same).select("a.doc_id", "a.key", "lang", "loss", "bytes"))

    trusted = scored.join(ids, "doc_id", "left_semi").where("bytes > 0")
    usual = trusted.groupBy("lang").agg((F.sum("loss") / F.sum("bytes")).alias("usual"))
    overall = trusted.agg((F.sum("loss") / F.sum("bytes")).alias("overall_usual"))
    smooth = (F.col("loss") + PRIOR_BYTES * F.coalesce("usual", "overall_usual")) / (F.col("bytes") + PRIOR_BYTES)
    perplexity = F.when(F.col("bytes") > 0, F.exp(smooth))
    rated = scored.join(F.broadcast(usual), "lang", "left").join(F.broadcast(overall)).withColumn("perplexity", perplexity)
    known = rated.join(ids, "doc_id", "left_semi")
    top = (margin * F.percentile_approx("perplexity", quantile, 10_000)).alias("top")
    limits, all_limit = known.groupBy("lang").agg(top), known.agg(top.alias("all_top"))
    limit = F.coalesce("top", "all_top")
    return (
        rated.join(F.broadcast(limits), "lang", "left")
        .join(F.broadcast(all_limit))
        .select("doc_id", "lang", "key", "perplexity", limit.alias("limit"), F.coalesce(F.col("perplexity") <= limit, F.lit(True)).alias("accepted"))
    )
