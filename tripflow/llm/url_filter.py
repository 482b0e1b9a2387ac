"""Verdicts on web addresses by a list of rules for hosts and paths.

The list lies in files of sorted 64-bit digests, which all tasks of a machine map into their
memory, so that it may be larger than what a task can hold. The possible rules of many
addresses are looked up at once by binary search, and the stored text confirms each hit.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.frames import cut, shared_file

#: Most rules of one file; the list passes through the driver file by file.
FILE_RULES = 500_000
#: Stands before a host that has rules. No host and path together begin like this.
_HOST = "//"

Batches = Iterator[pa.RecordBatch]


def lower_ascii(text: Column) -> Column:
    """Text with A-Z in lower case and all else as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, and then up to ``?`` or ``#``.

    Both are empty for NULL and for text without ``://``.
    """
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return lower_ascii(host), path


def _packed(rows: pa.Table) -> bytes:
    """The entries in order of their digests: their number, digests, ends, flags and texts."""
    digests = rows["digest"].to_numpy().view(np.uint64)
    order = np.argsort(digests, kind="stable")
    texts = [text.encode() for text in rows["entry"].take(pa.array(order)).to_pylist()]
    ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
    flags = rows["blocked"].to_numpy()[order].astype(np.int64)
    return b"".join([np.int64(len(texts)).tobytes(), digests[order].tobytes(), ends.tobytes(), flags.tobytes(), *texts])


class _Entries:
    """A file of entries, mapped into memory."""

    def __init__(self, name: str):
        path = SparkFiles.get(name)
        count = int(np.fromfile(path, np.int64, 1)[0])
        self.digests = np.memmap(path, np.uint64, "r", 8, (count,))
        self.ends = np.memmap(path, np.int64, "r", 8 + 8 * count, (count,))
        self.blocked = np.memmap(path, np.int64, "r", 8 + 16 * count, (count,))
        self.texts = np.memmap(path, np.uint8, "r", 8 + 24 * count)

    def find(self, texts: list[bytes], digests: np.ndarray) -> np.ndarray:
        """The place of each text among the entries, or -1."""
        at = np.searchsorted(self.digests, digests)
        found = np.full(len(texts), -1)
        waiting = np.flatnonzero(at < len(self.digests))
        while len(waiting):
            waiting = waiting[self.digests[at[waiting]] == digests[waiting]]
            for i in waiting:
                place = at[i]
                if self.texts[self.ends[place - 1] if place else 0 : self.ends[place]].tobytes() == texts[i]:
                    found[i] = place
            # Different texts of one digest are neighbours.
            waiting = waiting[found[waiting] < 0]
            at[waiting] += 1
            waiting = waiting[at[waiting] < len(self.digests)]
        return found


def _look_up(files: list[_Entries], texts: list[str]) -> np.ndarray:
    """For each text -1 if it is no entry, else whether that entry is one that blocks."""
    encoded = [text.encode() for text in texts]
    digests = np.fromiter((xxhash.xxh64_intdigest(text, 42) for text in encoded), np.uint64, len(encoded))
    out = np.full(len(texts), -1)
    for file in files:
        place = file.find(encoded, digests)
        out[place >= 0] = file.blocked[place[place >= 0]]
    return out


def _domains(host: str, longest: int) -> list[str]:
    """The host and the domains that it belongs to, as far as they are no longer than the longest rule's."""
    found = [host] if host else []
    at = host.find(".", max(0, len(host) - longest - 1))
    while 0 <= at < len(host) - 1:
        found.append(host[at + 1 :])
        at = host.find(".", at + 1)
    return found


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """The rule that fits each address and its verdict: ``page_id, host, path, rule, verdict``.

    ``pages`` has ``page_id`` and ``url``, ``rules`` has ``host``, ``path`` and ``blocked``;
    other columns are ignored. A rule fits its host and all subdomains, if the address's path
    starts with the rule's. The longest rule wins; of equally long ones, that of the longer
    host. What is both allowed and blocked is blocked. Case matters in paths only.

    There is one row per input row. Addresses that no rule fits are allowed, and ``rule`` is
    NULL; so are NULL and text that is no address, whose host and path are empty. A rule with
    a NULL path stands for all paths. Rules that no address can fit, such as those without a
    host, are left out.
    """
    spark = pages.sparkSession
    parts = rules.select(lower_ascii(F.col("host").cast("string")).alias("host"), F.coalesce(F.col("path").cast("string"), F.lit("")).alias("path"), F.coalesce("blocked", F.lit(False)).alias("blocked"))
    parts = parts.where("host <> '' and not contains(host, '/') and (path = '' or startswith(path, '/'))")
    parts = cut(parts.groupBy("host", "path").agg(F.max("blocked").alias("blocked")))
    entries = parts.select(F.concat("host", "path").alias("entry"), "blocked").union(parts.select(F.concat(F.lit(_HOST), "host"), F.lit(False)).distinct())
    entries = cut(entries.withColumn("digest", F.xxhash64("entry")))
    count = -(-entries.count() // FILE_RULES)
    names = [shared_file(spark, _packed(entries.where(F.pmod("digest", F.lit(count)) == number).toArrow())) for number in range(count)]
    sizes = sorted((row[0] for row in parts.select(F.char_length("path")).distinct().collect()), reverse=True)
    longest = parts.agg(F.max(F.char_length("host"))).first()[0] or 0

    def judged(batches: Batches) -> Batches:
        files = [_Entries(name) for name in names]
        for batch in batches:
            hosts, paths = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            domains = {host: _domains(host, longest) for host in set(hosts)}
            names_ = list({domain for some in domains.values() for domain in some})
            ruled = {name for name, hit in zip(names_, _look_up(files, [_HOST + name for name in names_]), strict=True) if hit >= 0}
            tried = [
                (i, domain, domain + path[:size])
                for i, (host, path) in enumerate(zip(hosts, paths, strict=True))
                for domain in domains[host]
                if domain in ruled
                for size in sizes
                if size <= len(path)
            ]
            best: dict[int, tuple[int, int, str, str]] = {}
            for (i, domain, rule), hit in zip(tried, _look_up(files, [x[2] for x in tried]), strict=True):
                if hit >= 0:
                    best[i] = max(best.get(i, (-1,)), (len(rule), len(domain), rule, "block" if hit else "allow"))
            found = [best.get(i, (0, 0, None, "allow")) for i in range(len(hosts))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x[2] for x in found], pa.string()), pa.array([x[3] for x in found], pa.string())],
                ["page_id", "host", "path", "rule", "verdict"],
            )

    host, path = host_and_path(F.col("url").cast("string"))
    addresses = pages.select(F.col("page_id").cast("long").alias("page_id"), host.alias("host"), path.alias("path"))
    return addresses.mapInArrow(judged, "page_id long, host string, path string, rule string, verdict string")
