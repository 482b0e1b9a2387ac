"""Language of documents, from a conditional random field over their words.

Each word of a line gets a language. Its features are the letter groups in it, its first and
last letters, and the word itself; transitions between the languages of neighbouring words
are learned too, so a stray foreign word is told from a passage in another language. The
probabilities of the words come from the forward-backward algorithm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.frames import on_workers
from tripflow.llm.words import hash_words, mix, text_slices

#: The model is fitted to at most so many distinct texts of each language, chosen by a hash.
TRAINING_DOCS = 250
#: Made-up lines of training words, and the words of each; half of them change the language.
TRAINING_LINES, LINE_WORDS = 24_000, 32
BATCH_LINES, EPOCHS, RATE = 400, 3, 0.3
TABLE_SIZE = 1 << 17
#: Longer lines are labelled in pieces of so many words.
CHAIN_WORDS = 64
UNKNOWN = "und"

#: Lower-cased letters as they are, and all bytes beyond ASCII; 0 between words.
_LETTERS = np.zeros(256, np.uint8)
_LETTERS[ord("a") : ord("z") + 1] = _LETTERS[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[128:] = np.arange(128, 256)
_HASHED = np.where(_LETTERS > 0, mix(_LETTERS), np.uint64(0))
_WORD = regex.compile(rb"[a-zA-Z\x80-\xff]+")


class _Words:
    """The words of texts with their features, as places in the table of weights."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        texts = len(offsets) - 1
        # A gap after each text, so that no feature spans two.
        at = np.arange(len(data)) + np.repeat(np.arange(texts) + 2, np.diff(offsets))
        letters = np.zeros(len(data) + texts + 3, np.int64)
        letters[at] = _LETTERS[data]
        inside = np.flatnonzero(letters)
        now, one, two, after = letters[inside], letters[inside - 1], letters[inside - 2], letters[inside + 1]
        two = np.where(one > 0, two, 0)
        self.starts, stops = np.flatnonzero(one == 0), np.flatnonzero(after == 0)
        self.pairs = self._slot(now | one << 8 | 1 << 24)
        self.triples = self._slot(now | one << 8 | two << 16 | 2 << 24)
        self.ends = self._slot(now[stops] | one[stops] << 8 | 3 << 24)
        self.words = self._slot(hash_words(data, offsets, _HASHED).hashes)
        breaks = np.zeros(len(letters), np.int64)
        breaks[at] = data == ord("\n")
        places = inside[self.starts]
        self.texts = np.searchsorted(offsets, np.searchsorted(at, places), "right") - 1  # of empty texts, the last one begins there
        self.lines = np.cumsum(breaks)[places]

    @staticmethod
    def _slot(values: np.ndarray) -> np.ndarray:
        return (mix(values) % np.uint64(TABLE_SIZE)).astype(np.int32)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """The weight of each language for each word."""
        if not len(self.starts):
            return np.zeros((0, weights.shape[1]), np.float32)
        letters = weights[self.pairs] + weights[self.triples]
        return np.add.reduceat(letters, self.starts, axis=0) + weights[self.ends] + weights[self.words]

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        """The errors of all words that have a feature, added up for each feature."""
        sizes = np.diff(np.append(self.starts, len(self.pairs)))
        slots = np.concatenate([self.pairs, self.triples, self.ends, self.words])
        spread = np.repeat(errors, sizes, axis=0)
        spread = np.concatenate([spread, spread, errors, errors])
        return np.stack([np.bincount(slots, column, TABLE_SIZE) for column in spread.T], axis=1)


def _forward_backward(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For chains ``(step, chain, language)``, each word's probabilities and the expected moves.

    Steps beyond a chain's end have equal scores for all languages.
    """
    likely = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(moves)
    ahead = np.empty_like(likely)
    behind = np.ones_like(likely)
    ahead[0] = likely[0] / likely[0].sum(axis=1, keepdims=True)
    for t in range(1, len(likely)):
        step = (ahead[t - 1] @ move) * likely[t]
        ahead[t] = step / step.sum(axis=1, keepdims=True)
    for t in range(len(likely) - 2, -1, -1):
        step = (likely[t + 1] * behind[t + 1]) @ move.T
        behind[t] = step / step.sum(axis=1, keepdims=True)
    words = ahead * behind
    words /= words.sum(axis=2, keepdims=True)
    joint = ahead[:-1, :, :, None] * move * (likely[1:] * behind[1:])[:, :, None, :] if len(likely) > 1 else np.zeros((1, 1, *moves.shape))
    return words, (joint / np.maximum(joint.sum(axis=(2, 3), keepdims=True), 1e-30)).sum(axis=(0, 1))


def fit(texts: dict[str, list[str]]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The languages, the weights of features and those of moves, from texts by language."""
    random = np.random.default_rng(0)
    known = {lang: words for lang, some in texts.items() if (words := [w for text in some for w in _WORD.findall(text.encode())])}
    languages = sorted(known)
    streams = [known[lang] for lang in languages]
    n = len(languages)
    weights, moves = np.zeros((TABLE_SIZE, n), np.float32), np.zeros((n, n))
    if n < 2:
        return languages, weights, moves
    seen, seen_moves = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    batches = []
    for _ in range(TRAINING_LINES // BATCH_LINES):
        lines, labels = [], np.empty((LINE_WORDS, BATCH_LINES), np.int64)
        for i in range(BATCH_LINES):
            cut = random.integers(1, LINE_WORDS) if random.random() < 0.5 else LINE_WORDS
            line = []
            for size in (cut, LINE_WORDS - cut):
                lang = random.integers(n)
                labels[len(line) : len(line) + size, i] = lang
                start = random.integers(len(streams[lang]))
                line += [streams[lang][j % len(streams[lang])] for j in range(start, start + size)]
            lines.append(b" ".join(line))
        data = np.frombuffer(b"".join(lines), np.uint8)
        batches.append((_Words(data, np.cumsum([0, *map(len, lines)])), labels))
    for _ in range(EPOCHS):
        for words, labels in batches:
            scores = words.scores(weights).reshape(BATCH_LINES, LINE_WORDS, n).transpose(1, 0, 2)
            likely, expected = _forward_backward(scores, moves)
            truth = np.eye(n)[labels]
            slope = words.gradient((likely - truth).transpose(1, 0, 2).reshape(-1, n)) / BATCH_LINES
            made = np.zeros_like(moves)
            np.add.at(made, (labels[:-1].ravel(), labels[1:].ravel()), 1)
            slope_moves = (expected - made) / BATCH_LINES
            seen += slope**2
            seen_moves += slope_moves**2
            weights -= RATE * slope / np.sqrt(seen)
            moves -= RATE * slope_moves / np.sqrt(seen_moves)
    return languages, weights, moves


def _labelled(words: _Words, texts: int, weights: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The mean probability of each language over the words of each text."""
    scores = words.scores(weights)
    count = len(scores)
    if not count:
        return np.zeros((texts, weights.shape[1]))
    new = np.ones(count, bool)
    new[1:] = (words.lines[1:] != words.lines[:-1]) | (words.texts[1:] != words.texts[:-1])
    place = np.arange(count) - np.maximum.accumulate(np.where(new, np.arange(count), 0))
    step = place % CHAIN_WORDS
    chain = np.cumsum(step == 0) - 1
    padded = np.zeros((int(step.max()) + 1, int(chain[-1]) + 1, weights.shape[1]), np.float32)
    padded[step, chain] = scores
    likely = _forward_backward(padded, moves)[0][step, chain]
    sums = np.stack([np.bincount(words.texts, column, texts) for column in likely.T], axis=1)
    return sums / np.maximum(np.bincount(words.texts, minlength=texts), 1)[:, None]


def _sample(labelled: DataFrame) -> dict[str, list[str]]:
    """Distinct texts of each language, those of the smallest hashes: the same in each run."""
    keyed = labelled.withColumn("key", F.xxhash64("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    first = keyed.select("lang", "key").distinct().withColumn("place", place).where(F.col("place") <= TRAINING_DOCS)
    chosen = keyed.join(F.broadcast(first.drop("place")), ["lang", "key"]).groupBy("lang", "key").agg(F.first("text").alias("text"))
    texts: dict[str, list[str]] = {}
    for row in sorted(chosen.collect(), key=lambda row: (row["lang"], row["key"])):
        texts.setdefault(row["lang"], []).append(row["text"])
    return texts


def identify_languages(docs: DataFrame, may_learn: Column) -> DataFrame:
    """The language of each document: ``doc_id, lang_pred, score``.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; other columns are ignored. The model is
    learned from rows where ``may_learn`` holds and ``lang`` is known; predictions use the
    text alone. ``score`` is the mean probability of the language over all words.

    There is one row per input row. NULL texts and texts without a letter are ``und`` with
    score 0, and so is everything if there is nothing to learn from.
    """
    labelled = docs.where(may_learn).where("lang is not null and text is not null").select("lang", "text")
    languages, weights, moves = fit(_sample(labelled))
    model = on_workers(docs.sparkSession, lambda *parts: parts, weights, moves)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                n = len(offsets) - 1
                means = _labelled(_Words(data, offsets), n, *model())
                best = means.argmax(axis=1)
                score = np.clip(means[np.arange(n), best], 0, 1)
                names = pa.array(languages).take(pa.array(best))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), batch.column(2).slice(first, n), names, pa.array(score.astype(float))],
                    ["doc_id", "lettered", "lang_pred", "score"],
                )

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), lettered.alias("lettered"))
    if not languages:
        return texts.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    found = texts.mapInArrow(rows, "doc_id long, lettered boolean, lang_pred string, score double")
    return found.select(
        "doc_id",
        F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"),
    )
