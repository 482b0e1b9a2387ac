"""Spelling variants of words, grouped around the spelling that is used most.

Words one edit apart are found by pivotal grams. A word's pairs of letters are ranked by how
rare they are. Two of its rarest that do not overlap are its pivots: one edit leaves one of them
whole, and it is then among the rarest pairs of the other word too, unless the same holds the
other way round. All of the word that lies on one side of this pair is unchanged as well.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.frames import cut, on_workers
from tripflow.llm.words import text_slices

#: A word: letters of Western European languages, A-Z in lower case.
WORD = r"[a-zÀ-ÿ]+"
LEAST_LETTERS, LEAST_COUNT = 6, 5
#: A variant is used at most a fifth as often as its form.
FORM_RATIO = 5
#: Distinct words that a task collects before it passes them on.
HELD_WORDS = 300_000
#: A side of a pair that is no longer than this is shared by many words, so more is asked of them.
SHORT_SIDE = 5

GRAM, EDITS = 2, 1

Batches = Iterator[pa.RecordBatch]


def _counted(batches: Batches) -> Batches:
    find = regex.compile(WORD).findall
    held: Counter[str] = Counter()

    def made() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for _, data, offsets in text_slices(batch.column(0)):
            # Texts are parted by a blank, so that no word spans two.
            text = b" ".join(data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True))
            held.update(find(text.lower().decode()))  # of bytes, only A-Z become lower case
            if len(held) > HELD_WORDS:
                yield made()
                held.clear()
    yield made()


def count_words(docs: DataFrame) -> DataFrame:
    """Words of six letters and more that occur five times and more in all texts: ``word, n``.

    ``docs`` has ``text``; other columns are ignored. NULL has no words.
    """
    words = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_counted, "word string, n long")
    return words.where(F.char_length("word") >= LEAST_LETTERS).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def pivots(grams: list[tuple[int, int]]) -> list[int]:
    """The places of the two pairs that are the least frequent together and do not overlap.

    ``grams`` has the place and the frequency of each pair, in order of places. For each
    number of pairs, the best choice among those up to a place follows from shorter ones.
    """
    best: list[dict[int, tuple[int, list[int]]]] = [{-1: (0, [])}]
    for _ in range(EDITS + 1):
        chosen: dict[int, tuple[int, list[int]]] = {}
        for place, frequency in grams:
            before = [x for end, x in best[-1].items() if end <= place]
            if before:
                total, places = min(before)
                chosen[place + GRAM] = (total + frequency, [*places, place])
        best.append(chosen)
    return min(best[-1].values())[1]


def _sides(word: str, place: int) -> Iterator[str]:
    """What another word with this pair must share, if the edit is behind the pair or before it.

    The changed side of the two words is halved by the length of the shorter word, and one of
    the halves is unchanged too.
    """
    for name, same, other in (("<", word[: place + GRAM], word[place + GRAM :]), (">", word[place:], word[:place])):
        if len(same) > SHORT_SIDE:
            yield name + same
            continue
        for size in (len(other) - 1, len(other)):
            if size >= 0:
                half = size // 2
                yield f"{name}{same}|{size}|{other[:half]}"
                yield f"{name}{same}|{size}||{other[len(other) - size + half :]}"


def _keys(word: str, frequency: dict[str, int]) -> tuple[set[int], set[int]]:
    """Digests of what the word's pivots and its rarest pairs ask of other words."""
    ranked = sorted((frequency[word[i : i + GRAM]], word[i : i + GRAM], i) for i in range(len(word) - GRAM + 1))
    first = ranked[: GRAM * EDITS + 1]
    chosen = pivots(sorted((place, count) for count, _, place in first))
    # Pairs that read like the last of these are as rare.
    rarest = [place for count, gram, place in ranked if (count, gram) <= first[-1][:2]]
    digests = ({xxhash.xxh64_intdigest(side.encode()) - (1 << 63) for place in places for side in _sides(word, place)} for places in (chosen, rarest))
    return next(digests), next(digests)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter: ``word, near``.

    ``words`` has distinct ``word``s of four letters and more. Each pair has two rows.
    """
    grams = F.explode(F.array_distinct(F.transform(F.sequence(F.lit(1), F.char_length("word") - GRAM + 1), lambda i: F.substring(F.col("word"), i, F.lit(GRAM)))))
    # As many pairs as the alphabet allows.
    frequency = dict(words.select(grams.alias("gram")).groupBy("gram").count().collect())
    shared = on_workers(words.sparkSession, lambda x: x, frequency)

    def keyed(batches: Batches) -> Batches:
        for batch in batches:
            rows = [(key, kind, word) for word in batch.column(0).to_pylist() for kind, keys in zip((True, False), _keys(word, shared()), strict=True) for key in keys]
            columns = list(zip(*rows, strict=True)) or [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.bool_(), pa.string()), strict=True)], ["key", "pivot", "word"])

    keys = cut(words.select("word").mapInArrow(keyed, "key long, pivot boolean, word string"))
    pivot, rarest = keys.where("pivot").select("key", "word"), keys.where("not pivot").select("key", F.col("word").alias("near"))
    close = (F.abs(F.char_length("word") - F.char_length("near")) <= EDITS) & (F.levenshtein("word", "near", EDITS) == EDITS)
    found = pivot.join(rarest, "key").where(close).select(F.least("word", "near").alias("a"), F.greatest("word", "near").alias("b")).distinct()
    found = cut(found)
    return found.toDF("word", "near").union(found.select("b", "a"))


def spelling_variants(words: DataFrame) -> DataFrame:
    """Each word with the form it is a variant of: ``word, n, n_near, form, form_n, root``.

    ``words`` has distinct ``word``s with their numbers ``n``, as ``count_words`` gives them.
    ``n_near`` counts the words that are one edit away. ``form`` is the most frequent of these,
    the first in code-point order if several are, provided that it is five times as frequent as
    the word; else it is NULL. ``root`` is where the forms of forms end, or the word itself.
    """
    words = cut(words.select("word", "n"))
    near = near_words(words).join(words.toDF("near", "near_n"), "near")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    counted = words.join(near.groupBy("word").agg(F.count("*").alias("n_near"), best), "word", "left")
    form_n = -F.col("best.n")
    is_form = form_n >= FORM_RATIO * F.col("n")
    formed = cut(counted.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, form_n).alias("form_n")))

    # Forms are ever more frequent, so the steps end; each pass doubles those already made.
    roots = cut(formed.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.toDF("root", "next")
        roots = cut(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return formed.join(roots.drop("moved"), "word", "left").withColumn("root", F.coalesce("root", "word"))
