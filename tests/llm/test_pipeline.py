"""The stages of the corpus pipeline, each on its own, and a whole run. All texts are made up."""

import os
import random
from collections import Counter

import pytest

import corpus_pipeline as P

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _rejected string, key int, component_id int"


def words(n, seed):
    draw = random.Random(seed)
    return " ".join(f"{draw.choice(['ba', 'to', 'mi'])}{draw.choice(['ra', 'lo', 'ku'])}{draw.choice(['', 'n', 's'])}{draw.randrange(40)}" for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    base = words(120, 1)
    texts = [base, base.replace("ba", "xx", 1), words(120, 2), f"{words(60, 3)} {words(12, 99)} {words(60, 4)}", None, "", "#%@! " * 60]
    rows = [(i, text, "en", f"site{i}", len(text or ""), "x", 1, 2) for i, text in enumerate(texts)]
    rows += [(10 + i, f"{words(50, 10 + i)}\nSubscribe now", "en", f"site{i}", 400, "x", 1, 2) for i in range(30)]
    # Rows without an id: a near copy, a repeated one, and one that holds a benchmark passage.
    rows += [(None, base + " more", "en", None, 1, None, None, None), *[(None, words(90, 5), None, None, 1, None, None, None)] * 3]
    rows += [(None, f"{words(70, 6)} {words(12, 99)}", "en", None, 1, None, None, None), rows[2]]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in [2, *range(10, 40)]], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, words(12, 99))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def lost(docs, kept):
    assert kept.columns == docs.columns
    return Counter(tuple(row) for row in docs.collect()) - Counter(tuple(row) for row in kept.collect())


def test_low_quality_goes(spark, folder, docs):
    gone = lost(docs, P.reject_low_quality(spark, docs, folder))
    assert {row[0] for row in gone} == {6}


def test_boilerplate_goes(spark, folder, docs):
    kept = P.drop_boilerplate(spark, docs, folder).collect()
    assert len(kept) == docs.count() and not any("Subscribe" in (row["text"] or "") for row in kept)
    assert {row["n_chars"] for row in kept if row["doc_id"] == 10} == {len(words(50, 10)) }
    assert {(row["_rejected"], row["key"]) for row in kept if row["doc_id"] is not None} == {("x", 1)}


def test_one_of_each_group_stays(spark, folder, docs):
    gone = lost(docs, P.drop_near_duplicates(spark, docs, folder))
    assert sorted((row[0] is None, row[0] or 0, row[1], times) for row, times in gone.items()) == sorted(
        [(False, 1, words(120, 1).replace("ba", "xx", 1), 1), (False, 2, words(120, 2), 1), (True, 0, words(120, 1) + " more", 1), (True, 0, words(90, 5), 2)]
    )


def test_contaminated_documents_go(spark, folder, docs):
    gone = lost(docs, P.drop_contaminated(spark, docs, folder))
    assert {(row[0], row[1][-20:]) for row in gone} == {(3, words(60, 4)[-20:]), (None, words(12, 99)[-20:])}


def test_empty_tables(spark, folder, docs):
    for _, stage in P.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_a_whole_run(spark, folder):
    tokens = P.run(spark, folder).collect()
    assert sorted(row["doc_id"] for row in tokens if row["doc_id"] is not None) == [0, 2, 4, 5, *range(10, 40)]
    assert all(len(row["ids"]) == 4 * row["n_tokens"] for row in tokens) and os.path.isdir(folder)
