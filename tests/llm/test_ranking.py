"""Ranked search against scoring every document, on texts made up for the tests."""

import random
import re
from collections import Counter
from math import floor, log

import pytest

from tripflow.llm import ranking
from tripflow.llm.ranking import index_documents, search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in WORD.findall(text or "")]


def plainly(docs, queries, k):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(word for _, c in counts for word in c)
    rows = set()
    for query_id, text in queries:
        scored = []
        for doc_id, c in counts:
            length = 75 + 25 * c.total() * n_docs // max(total, 1)
            score = sum(floor(1000 * log((2 * n_docs + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * length)) for w in terms(text) if w in c)
            if score > 0:
                scored.append((-score, doc_id))
        rows |= {(query_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)}
    return rows


@pytest.mark.parametrize("postings", [1, 3_000, 1_000_000])
def test_all_documents_are_scored(spark, monkeypatch, postings):
    monkeypatch.setattr(ranking, "SHARD_POSTINGS", postings)
    monkeypatch.setattr(ranking, "QUERIES", 7)
    monkeypatch.setattr(ranking, "BLOCK", 16)
    draw = random.Random(postings)

    def text(size):
        return " ".join(f"W{int(draw.paretovariate(0.6)) % 900}" for _ in range(size))

    docs = [(i, text(draw.randrange(1, 80))) for i in range(600)]
    docs += [(1000 + i, docs[5][1]) for i in range(60)]  # copies with equal scores
    docs += [(2000, "w7 " * 700), (2001, None), (2002, ""), (2003, ". ,"), (2004, "Été été W1-w2"), (2005, text(20_000))]
    queries = [(i, text(draw.randrange(1, 30))) for i in range(20)] + [(50, docs[5][1]), (51, "w7 w7 w7"), (52, "Été"), (53, "nowhere"), (54, ""), (55, None)]
    frame = spark.createDataFrame([(*doc, 1) for doc in docs] + [(None, "w7", 1)], "doc_id long, text string, sizes int").repartition(3)
    found = search(index_documents(frame), spark.createDataFrame(queries + queries[:3], "query_id long, text string"), 5)
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plainly(docs, queries, 5)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = docs.withColumnRenamed("doc_id", "query_id")
    assert search(index_documents(docs.limit(0)), queries).count() == 0
    assert search(index_documents(docs), queries.limit(0)).count() == 0
