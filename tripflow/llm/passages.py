"""Passages that documents share, exactly or with small changes, by collinear chaining.

Documents are sampled for seeds: short word runs, which survive many changes, and long ones,
which few other documents share. A seed's occurrences are matched with the one in the
document of the smallest id, so that the matches grow with the text and not with the pairs
that share it. The matches of two documents are chained in order, at a cost for gaps, with
the help of a Fenwick tree; the words along each chain, be it a single seed, are then aligned
to find where passages begin and end and how much of them agrees.

The first document with a seed need not have the passage around it. So what is in no passage
yet is compared with all other documents that have two of its seeds some way apart, as few
do that do not share a passage. Most find one in the first of them, and the rest go on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.frames import cut, hinted, release
from tripflow.llm.words import ALPHANUMERIC, hash_words, runs, text_slices
from tripflow.session import new_run_dir, remove_own_dir

#: Words in a seed. Of a passage with every fifth word changed, only runs of four stay equal.
#: One of ``SAMPLED`` seeds is taken, by its hash alone, so that changes around it do no harm.
SEED_WORDS, SAMPLED = 4, 2
#: Where one word is repeated, only each so many words begin a seed.
REPEATED = 16
#: Words in a passage, and the share of them that must agree.
PASSAGE_WORDS, AGREEING = 50, 0.8
#: Words in a long seed. Every unchanged passage has one among its sampled ones. Few texts
#: share it but not the passage, while short seeds may all stand in other documents too.
LONG_WORDS = 30
SPACING = PASSAGE_WORDS - LONG_WORDS + 1
#: Cost of each word between two seeds of a chain, in either document. A seed gains its words,
#: so a chain spans gaps of up to 100 words; what does not agree is left out by the alignment.
GAP_COST = 0.02
#: Seeds of two chains that are no further apart than this stand for the same words.
NEARBY = 8
#: Words between the beginnings of two seeds that are looked up together. Common phrases are
#: shorter than that, and seeds of one passage are further apart in nearly all cases.
APART = (20, PASSAGE_WORDS - SEED_WORDS)
#: Documents with the same two seeds that are compared at first; then four times as many, and so on.
COMPARED = 16
#: Words are fetched in stretches that begin and end at multiples of this.
STRETCH = 64

Batches = Iterator[pa.RecordBatch]


def _lowest(grams: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Whether each run has the smallest hash of some ``SPACING`` neighbouring runs."""
    n = len(grams)
    grams = np.where(whole, grams, np.iinfo(np.uint64).max)
    padded = np.concatenate([grams, np.full(SPACING, np.iinfo(np.uint64).max, np.uint64)])
    low = grams
    for j in range(1, SPACING):
        low = np.minimum(low, padded[j : j + n])
    # A window of a text's last words may reach into the next text; one more seed does no harm.
    chosen = low == grams
    for j in range(1, min(SPACING, n)):
        chosen[j:] |= low[:-j] == grams[j:]
    return chosen & whole


def _seeds(batches: Batches) -> Batches:
    for batch in batches:
        for first, data, offsets in text_slices(batch.column(1)):
            words = hash_words(data, offsets, ALPHANUMERIC)
            short, whole = runs(words, SEED_WORDS)
            long, long_whole = runs(words, LONG_WORDS)
            again = np.zeros(len(short), bool)
            again[1:] = short[1:] == short[:-1]
            again &= (np.arange(len(short)) - np.repeat(words.bounds[:-1], words.counts())) % REPEATED > 0
            at, long_at = np.flatnonzero(whole & ~again & (short % np.uint64(SAMPLED) == 0)), np.flatnonzero(_lowest(long, long_whole) & ~again)
            # The last bit tells long seeds from short ones.
            grams, at = np.concatenate([short[at] & ~np.uint64(1), long[long_at] | np.uint64(1)]), np.concatenate([at, long_at])
            owner = np.searchsorted(words.bounds, at, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(grams.view(np.int64)),
                    batch.column(0).take(pa.array(first + owner)),
                    pa.array((at - words.bounds[owner]).astype(np.int32)),
                ],
                ["seed", "doc", "at"],
            )


def _matched(batches: Batches) -> Batches:
    """The seeds that are sorted by hash, document and position, each but the first of a hash with that first one."""
    first = (np.empty(0, np.int64),) * 3
    for batch in batches:
        seeds, docs, at = (np.concatenate([a, b.to_numpy()]) for a, b in zip(first, batch.columns, strict=True))
        if not len(seeds):
            continue
        new = np.ones(len(seeds), bool)
        new[1:] = seeds[1:] != seeds[:-1]
        begins = np.flatnonzero(new)
        start = begins[np.cumsum(new) - 1]
        some = np.flatnonzero(~new)
        yield pa.RecordBatch.from_arrays(
            [pa.array(seeds[some]), pa.array(docs[some]), pa.array(docs[start[some]]), pa.array(at[some].astype(np.int32)), pa.array(at[start[some]].astype(np.int32))],
            ["seed", "doc", "other", "at", "other_at"],
        )
        first = tuple(column[begins[-1:]] for column in (seeds, docs, at))  # more of the last hash may follow


def _together(batches: Batches) -> Batches:
    """Every two seeds of a document that are ``APART``, from seeds sorted by document and position."""
    rest = None
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        if rest is not None:
            columns = [np.concatenate([a, b]) for a, b in zip(rest, columns, strict=True)]
        if not len(columns[0]):
            continue
        new = np.ones(len(columns[0]), bool)  # rows that repeat an id and its text repeat its seeds
        new[1:] = np.any([column[1:] != column[:-1] for column in columns[:3]], axis=0)
        doc, at, seed, is_open = columns = [column[new] for column in columns]
        # Seeds whose partners may follow in the next batch wait for it.
        known = 0 if rest is None else len(rest[0])
        waiting = int(((doc != doc[-1]) | (at < at[-1] - APART[1])).sum())
        one, two, step = [], [], 1
        while step < len(doc):
            near = np.flatnonzero((doc[step:] == doc[:-step]) & (at[step:] - at[:-step] <= APART[1]))
            if not len(near):
                break
            near = near[(near + step >= known) & (at[near + step] - at[near] >= APART[0])]
            one.append(near)
            two.append(near + step)
            step += 1
        a, b = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (one, two))
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (seed[a], seed[b], doc[a], at[a], at[b], is_open[a] & is_open[b])], ["seed", "next", "doc", "at", "next_at", "open"]
        )
        rest = [column[waiting:] for column in columns]


def chains(at: list[int], other_at: list[int]) -> list[list[int]]:
    """The best chains of matches, which are given in order of ``at``, as lists of their places.

    In a chain both positions rise. Each match gains the words of a seed, and each word from
    one match to the next costs ``GAP_COST``. A Fenwick tree over the ranks of the other
    positions keeps the best end so far for every prefix of them.
    """
    ranks = {value: i + 1 for i, value in enumerate(sorted(set(other_at)))}
    size = len(ranks) + 1
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * size
    scores, before, waiting = [], [], []
    for i, (a, b) in enumerate(zip(at, other_at, strict=True)):
        # Matches of one position must not follow each other.
        if waiting and at[waiting[0]] != a:
            for j in waiting:
                entry, node = (scores[j] + GAP_COST * (at[j] + other_at[j]), j), ranks[other_at[j]]
                while node < size:
                    tree[node] = max(tree[node], entry)
                    node += node & -node
            waiting = []
        best, node = (-np.inf, -1), ranks[b] - 1
        while node:
            best = max(best, tree[node])
            node -= node & -node
        gain = best[0] - GAP_COST * (a + b)
        scores.append(SEED_WORDS + max(gain, 0.0))
        before.append(best[1] if gain > 0 else -1)
        waiting.append(i)
    found, used = [], set()
    for end in sorted(range(len(at)), key=lambda i: -scores[i]):
        chain = []
        while end >= 0 and end not in used:
            used.add(end)
            chain.append(end)
            end = before[end]
        if chain:
            found.append(chain[::-1])
    return found


def _chained(batches: Batches) -> Batches:
    """The chains of matches that are sorted by both documents and position.

    A single short seed is shared by chance in most cases, and is no chain. Passages with every
    fifth word changed have two and more in 99 of 100 cases. Of chains that lead to the same
    words of a document, as texts with repeats have them, the best is enough.
    """
    key, at, other_at, long, rows = None, [], [], set(), []

    def close() -> None:
        covered: set[int] = set()
        for chain in chains(at, other_at) if len(at) > 1 or long else []:
            places = {at[i] // NEARBY for i in chain}
            if (len(chain) > 1 or chain[0] in long) and not places <= covered:
                covered |= {place + side for place in places for side in (-1, 0, 1)}
                rows.append((*key, [at[i] for i in chain], [other_at[i] for i in chain]))

    def made() -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * 4
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc", "other", "at", "other_at"])

    for batch in batches:
        for doc, other, a, b, is_long in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if (doc, other) != key:
                close()
                key, at, other_at, long = (doc, other), [], [], set()
            if not at or (at[-1], other_at[-1]) != (a, b):  # a short and a long seed can begin together
                at.append(a)
                other_at.append(b)
            if is_long:
                long.add(len(at) - 1)
        yield made()
        rows.clear()
    close()
    yield made()


def _stretches(batches: Batches) -> Batches:
    """The word hashes of the wanted stretches of each text."""
    for batch in batches:
        wanted = batch.column(2).to_pylist()
        for first, data, offsets in text_slices(batch.column(1)):
            words = hash_words(data, offsets, ALPHANUMERIC)
            short = (words.hashes >> np.uint64(48)).astype("<u2")  # one of 65,536 other words looks equal
            rows = [
                (first + i, x["low"], x["high"], short[words.bounds[i] : words.bounds[i + 1]][x["low"] : x["high"]].tobytes())
                for i in range(len(offsets) - 1)
                for x in wanted[first + i]
            ]
            columns = list(zip(*rows, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int32()), pa.array(columns[3], pa.binary())],
                ["doc", "low", "high", "words"],
            )


def align(mine: np.ndarray, other: np.ndarray, at: np.ndarray, other_at: np.ndarray) -> list[tuple[int, int, int, float]]:
    """The passages along a chain: start, end, the other start, and the share that agrees.

    Each word is compared with the one at the distance that the last seed before it had. A
    passage is the stretch where agreeing words outweigh others by the most, at three for one,
    or the longest that agrees well enough, if the former does not.
    """
    place = np.arange(max(0, at[0] - other_at[0]), min(len(mine), len(other) + at[-1] - other_at[-1]))
    there = place + (other_at - at)[np.maximum(np.searchsorted(at, place, "right") - 1, 0)]
    inside = (there >= 0) & (there < len(other))
    place, there = place[inside], there[inside]
    same = mine[place] == other[there]
    found, open_ = [], [(0, len(place))]
    while open_:
        low, high = open_.pop()
        part = same[low:high]
        if part.sum() < AGREEING * PASSAGE_WORDS:
            continue
        sums = np.concatenate([[0], np.cumsum(np.where(part, 1, -3))])
        end = int((sums - np.minimum.accumulate(sums)).argmax())
        start = int(sums[: end + 1].argmin())
        if end - start < PASSAGE_WORDS or part[start:end].mean() < AGREEING:
            start, end = _longest(part)
        if end - start >= PASSAGE_WORDS:
            found.append((int(place[low + start]), int(place[low + end - 1]) + 1, int(there[low + start]), float(part[start:end].mean())))
            open_ += [(low, low + start), (low + end, high)]
    return found


def _longest(same: np.ndarray) -> tuple[int, int]:
    """The longest stretch of which a share of ``AGREEING`` is true, without its untrue ends."""
    sums = np.concatenate([[0.0], np.cumsum(np.where(same, 1 - AGREEING, -AGREEING))]).round(6)
    starts = np.searchsorted(-np.minimum.accumulate(sums), -sums)  # the first from which on enough agrees
    end = int((np.arange(len(sums)) - starts).argmax())
    start = int(starts[end])
    agreeing = start + np.flatnonzero(same[start:end])
    return int(agreeing[0]), int(agreeing[-1]) + 1


def _aligned(batches: Batches) -> Batches:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            mine, other = np.frombuffer(row["words"], "<u2"), np.frombuffer(row["other_words"], "<u2")
            at, other_at = np.array(row["at"]) - row["low"], np.array(row["other_at"]) - row["other_low"]
            for start, end, other_start, share in align(mine, other, at, other_at):
                rows.append((row["doc"], row["low"] + start, end - start, row["other"], row["other_low"] + other_start, share))
        columns = list(zip(*rows, strict=True)) or [()] * 6
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64()]
        names = ["doc_id", "start", "n_words", "first_doc_id", "first_start", "agreeing"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def shared_passages(docs: DataFrame) -> DataFrame:
    """Passages of 50 words and more that also stand in another document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are runs of letters
    and digits with case ignored in A-Z, and are counted from 0. Each row names a passage of
    ``doc_id``, its ``start`` and ``n_words``, and the document ``first_doc_id`` of a smaller id
    where it stands from ``first_start`` on; ``agreeing`` is the share of equal words, 0.8 at
    least. Of a passage in many documents there is one row for each but the first.

    NULL and empty texts, and texts that share nothing, have no rows. Rows without an id are
    left out, and repeats within a document are not reported. Rows that repeat an id are read
    as versions of one document.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc"), F.col("text").cast("string").alias("text"))
    spark = texts.sparkSession
    found = texts.mapInArrow(_seeds, "seed long, doc long, at int")
    found = found.repartition("seed").sortWithinPartitions("seed", "doc", "at").mapInArrow(_matched, "seed long, doc long, other long, at int, other_at int")
    folder = new_run_dir(spark, "seeds")
    found.write.parquet(folder)
    release(spark)
    found = spark.read.schema(found.schema).parquet(folder)
    passages = cut(_passages(texts, found.where("doc <> other").select("doc", "other", "at", "other_at", F.expr("seed & 1 > 0").alias("long"))))

    seeds = _opened(found.select("seed", "doc", "at", F.lit(True).alias("open")), passages, F.col("at") + SEED_WORDS)
    shared = seeds.groupBy("seed").agg(F.min("doc").alias("low"), F.max(F.when(F.col("open"), F.col("doc"))).alias("high")).where("low < high")
    seeds = seeds.join(shared, "seed", "left_semi").select("doc", "at", "seed", "open").repartition("doc").sortWithinPartitions("doc", "at", "seed")
    both = seeds.mapInArrow(_together, "seed long, next long, doc long, at int, next_at int, open boolean")
    # Where a text repeats itself, two seeds are taken once in as many words as a passage has.
    both = both.groupBy("seed", "next", "doc", F.floor(F.col("at") / PASSAGE_WORDS)).agg(F.min(F.struct("at", "next_at")).alias("place"), F.bool_or("open").alias("open"))
    order = Window.partitionBy("seed", "next").orderBy("doc", "place")
    both = cut(both.select("seed", "next", "doc", "place.*", "open", F.row_number().over(order).alias("rank")))
    remove_own_dir(spark, folder)
    done, width, waiting = 0, COMPARED, both.where("open and rank > 1")
    while not waiting.isEmpty():
        others = both.where(F.col("rank").between(done + 1, done + width)).select("seed", "next", F.col("doc").alias("other"), F.col("at").alias("other_at"), F.col("next_at").alias("other_next"))
        pairs = waiting.join(others, ["seed", "next"]).where("other < doc")
        ends = F.inline(F.array(F.struct("at", "other_at"), F.struct(F.col("next_at").alias("at"), F.col("other_next").alias("other_at"))))
        more = cut(_passages(texts, pairs.select("doc", "other", ends).distinct().withColumn("long", F.lit(False))))
        passages, done, width = passages.union(more), done + width, width * 4
        waiting = cut(_opened(waiting.where(F.col("rank") > done + 1), more, F.col("next_at") + SEED_WORDS).where("open"))
    return _longest_only(passages)


def _opened(places: DataFrame, passages: DataFrame, end: Column) -> DataFrame:
    """``places`` with ``open`` made false where they lie inside one of the passages."""
    spans = passages.groupBy(F.col("doc_id").alias("doc")).agg(F.collect_set(F.struct("start", (F.col("start") + F.col("n_words")).alias("end"))).alias("_spans"))
    inside = F.exists("_spans", lambda span: (F.col("at") >= span["start"]) & (end <= span["end"]))
    return places.join(spans, "doc", "left").withColumn("open", F.col("open") & ~F.coalesce(inside, F.lit(False))).drop("_spans")


def _passages(texts: DataFrame, matches: DataFrame) -> DataFrame:
    """The passages along the chains of matches."""
    found = matches.repartition("doc").sortWithinPartitions("doc", "other", "at", "other_at")
    found = found.mapInArrow(_chained, "doc long, other long, at array<int>, other_at array<int>")

    def stretch(at: str, low: str, high: str) -> list:
        begin = F.greatest(F.lit(0), F.element_at(at, 1) - STRETCH)
        end = F.element_at(at, -1) + 2 * STRETCH
        return [(begin - begin % STRETCH).cast("int").alias(low), (end - end % STRETCH).cast("int").alias(high)]

    found = cut(found.select("*", *stretch("at", "low", "high"), *stretch("other_at", "other_low", "other_high")))
    release(texts.sparkSession)
    wanted = found.select("doc", "low", "high").union(found.select("other", "other_low", "other_high")).distinct()
    wanted = cut(wanted.groupBy("doc").agg(F.collect_list(F.struct("low", "high")).alias("wanted")))
    words = cut(texts.join(hinted(wanted), "doc").mapInArrow(_stretches, "doc long, low int, high int, words binary"))
    both = found.join(words, ["doc", "low", "high"]).join(words.toDF("other", "other_low", "other_high", "other_words"), ["other", "other_low", "other_high"])
    return both.mapInArrow(_aligned, "doc_id long, start long, n_words long, first_doc_id long, first_start long, agreeing double")


def _longest_only(passages: DataFrame) -> DataFrame:
    """Several chains of two documents can lead to one passage; a part of a longer one is no passage of its own."""
    end = F.col("start") + F.col("n_words")
    before = Window.partitionBy("doc_id", "first_doc_id").orderBy("start", F.desc("n_words"), "first_start").rowsBetween(Window.unboundedPreceding, -1)
    return passages.withColumn("_reached", F.max(end).over(before)).where(F.col("_reached").isNull() | (end > F.col("_reached"))).drop("_reached")
