"""Byte-pair encoding of whole documents, and decoding.

Encoding merges the leftmost adjacent pair of the lowest rank until no pair has a rank. The
ranks of a word's pairs are the leaves of a segment tree of minima: its root names the next
merge, and a merge changes three leaves and their ancestors. Trees of equally deep words are
stored as rows of one array and merge in step.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.frames import on_workers

#: Encoded words that a task remembers before it starts anew.
REMEMBERED_WORDS = 200_000
SLICE_BYTES = 1 << 18
_NONE = np.iinfo(np.int64).max


def _byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(byte if byte in shown else next(spare)) for byte in range(256)]


def _taken(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``flat`` with these starts and sizes, one after the other."""
    ends = np.cumsum(sizes)
    return flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


class Tokenizer:
    """A byte-level vocabulary with word ends, read from the text of a ``tokenizer.json``.

    Text is composed (NFC) and lower-cased; white space separates words and is dropped.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        vocabulary, merges = parts["model"]["vocab"], parts["model"]["merges"]
        end = parts["model"]["end_of_word_suffix"]
        self.special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        self.tokens = [""] * (max(*vocabulary.values(), *self.special.values()) + 1)
        for token, number in (vocabulary | self.special).items():
            self.tokens[number] = token
        self.inner = np.array([vocabulary[c] for c in _byte_characters()], np.int64)
        self.last = np.array([vocabulary[c + end] for c in _byte_characters()], np.int64)
        pairs = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.int64)
        merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.ranks = np.argsort(pairs, kind="stable")
        self.pairs, self.merged = pairs[self.ranks], merged
        split = next(p["pattern"]["Regex"] for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        # Words met so far; a Python worker keeps them from one task to the next.
        self.seen: dict[str, int] = {}
        self.ids, self.starts = np.empty(0, np.uint32), np.zeros(1, np.int64)
        self.pattern = split.replace(r"\s", r"\p{White_Space}")

    def _leaves(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Rank and place of the pairs as one number, smallest for the next merge."""
        pair = left << 32 | right
        found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[found] == pair) & (left >= 0) & (right >= 0), self.ranks[found] * width + at, _NONE)

    def _merge(self, symbols: np.ndarray) -> None:
        """Merges the symbols of each row in place; -1 stands for no symbol."""
        rows, width = symbols.shape[0], symbols.shape[1] - 1  # the last column stays empty
        places = np.arange(width)
        after = np.tile(np.minimum(places + 1, width), (rows, 1))
        after = np.concatenate([after, np.full((rows, 1), width)], axis=1)
        before = np.concatenate([np.tile(places - 1, (rows, 1)), np.full((rows, 1), -1)], axis=1)
        tree = np.full((rows, 2 * width), _NONE, np.int64)
        tree[:, width:] = self._leaves(symbols[:, :-1], symbols[:, 1:], places, width)
        level = width
        while level > 1:
            level //= 2
            tree[:, level : 2 * level] = tree[:, 2 * level : 4 * level].reshape(rows, level, 2).min(axis=2)
        live = np.flatnonzero(tree[:, 1] != _NONE)
        while len(live):
            rank, at = np.divmod(tree[live, 1], width)
            gone = after[live, at]
            following, previous = after[live, gone], before[live, at]
            symbols[live, at] = self.merged[rank]
            symbols[live, gone] = -1
            after[live, at] = following
            before[live, following] = at
            tree[live, width + gone] = _NONE
            tree[live, width + at] = self._leaves(self.merged[rank], symbols[live, following], at, width)
            # The first symbol has none before it; place -1 is the empty column.
            into = self._leaves(symbols[live, previous], self.merged[rank], previous, width)
            known = previous >= 0
            tree[live[known], width + previous[known]] = into[known]
            nodes = np.stack([gone, at, np.where(known, previous, at)]) + width
            while nodes[0, 0] > 1:
                nodes >>= 1
                tree[live, nodes] = np.minimum(tree[live, 2 * nodes], tree[live, 2 * nodes + 1])
            live = live[tree[live, 1] != _NONE]

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of the pieces of words, one after the other, and their number in each."""
        encoded = [piece.encode() for piece in pieces]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        depths = np.ceil(np.log2(np.maximum(lengths, 2))).astype(int)
        found, members, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)], np.zeros(len(pieces), np.int64)
        for depth in np.unique(depths):
            alike = np.flatnonzero(depths == depth)
            step = max(1, (1 << 17) >> int(depth))
            for some in (alike[i : i + step] for i in range(0, len(alike), step)):
                long = lengths[some]
                symbols = np.full((len(some), (1 << int(depth)) + 1), -1, np.int64)
                data = np.frombuffer(b"".join([encoded[i] for i in some]), np.uint8)
                symbols[np.arange(symbols.shape[1]) < long[:, None]] = self.inner[data]
                symbols[np.arange(len(some)), long - 1] = self.last[data[np.cumsum(long) - 1]]
                self._merge(symbols)
                kept = symbols >= 0
                found.append(symbols[kept])
                members.append(some)
                counts[some] = kept.sum(axis=1)
        order = np.concatenate(members)
        starts = np.empty(len(pieces), np.int64)
        starts[order] = np.cumsum(counts[order]) - counts[order]
        return _taken(np.concatenate(found), starts, counts), counts

    def encode(self, texts: Iterable[list[str | None]]) -> Iterator[list[np.ndarray]]:
        """The token ids of each text, for lists of texts. NULL is the empty text."""
        find = regex.compile(self.pattern).findall
        parts_of = regex.compile("|".join(f"({regex.escape(x)})" for x in self.special) or "(?!)").split
        blank = regex.compile(r"\p{White_Space}+")
        specials = list(self.special)
        for some in texts:
            if not self.seen or len(self.seen) > REMEMBERED_WORDS:
                # With a blank before it, a special token is no word of a text.
                self.seen = {f" {word}": i for i, word in enumerate(specials)}
                self.ids = np.array([self.special[x] for x in specials], np.uint32)
                self.starts = np.arange(len(specials) + 1)
            seen, starts = self.seen, self.starts
            words: list[str] = []
            bounds = [0]
            for text in some:
                for part in (parts_of(text) if any(x in text for x in specials) else [text]) if text else []:
                    if part in self.special:
                        words.append(f" {part}")
                    elif part:
                        # Each character is lower-cased alone, so no sigma becomes a final one.
                        part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                        # Python also splits at four control characters that are no white space.
                        odd = any(x in part for x in "\x1c\x1d\x1e\x1f")
                        words += filter(None, blank.split(part)) if odd else part.split()
                bounds.append(len(words))
            new = [word for word in dict.fromkeys(words) if word not in seen]
            if new:
                pieces = [[word] if word.isalpha() else find(word) for word in new]
                numbers: dict[str, int] = {}
                which = np.array([numbers.setdefault(x, len(numbers)) for found in pieces for x in found], np.int64)
                flat, counts = self.encode_pieces(list(numbers))
                begins = np.cumsum(counts) - counts
                made = _taken(flat, begins[which], counts[which]).astype(np.uint32)
                self.ids = np.concatenate([self.ids, made])
                edges = np.cumsum([len(found) for found in pieces])
                self.starts = starts = np.concatenate([starts, starts[-1] + np.concatenate([[0], np.cumsum(counts[which])])[edges]])
                seen.update(zip(new, range(len(seen), len(seen) + len(new)), strict=True))
            which = np.fromiter(map(seen.__getitem__, words), np.int64, len(words))
            sizes = starts[which + 1] - starts[which]
            flat = _taken(self.ids, starts[which], sizes)
            edges = np.concatenate([[0], np.cumsum(sizes)])[bounds]
            yield [flat[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of the ids, parted by blanks, as a vocabulary without a decoder gives them."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


def _slices(texts: pa.Array) -> Iterator[list[str | None]]:
    """The texts in order, about a quarter of a megabyte at a time."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, "right")))
        yield texts.slice(first, last - first).to_pylist()
        first = last


def encode_documents(docs: DataFrame, tokenizer_file: str, decode: bool = True) -> DataFrame:
    """Every document's tokens: ``doc_id, ids, decoded``; without ``decode``, only the former two.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, and there is one row per
    input row. ``ids`` holds little-endian unsigned 32-bit integers, the form in which
    token shards are stored; ``decoded`` is the text decoded from them. NULL and empty texts
    have no tokens. The strings of special tokens within a text become these tokens.
    ``tokenizer_file`` is read where the job is started.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = on_workers(docs.sparkSession, Tokenizer, file.read())

    names = ["doc_id", "ids", *(["decoded"] if decode else [])]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared()
        sizes: list[tuple[pa.Array, int]] = []

        def texts() -> Iterator[list[str | None]]:
            for batch in batches:
                first = 0
                for some in _slices(batch.column(1)):
                    sizes.append((batch.column(0), first))
                    first += len(some)
                    yield some

        for encoded in tokenizer.encode(texts()):
            doc_ids, first = sizes.pop()
            columns = [doc_ids.slice(first, len(encoded)), pa.array([ids.astype("<u4").tobytes() for ids in encoded], pa.binary())]
            if decode:
                columns.append(pa.array([tokenizer.decode(ids) for ids in encoded], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(rows, "doc_id long, ids binary" + ", decoded string" * decode)
