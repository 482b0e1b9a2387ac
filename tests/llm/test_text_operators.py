"""The corpus operators against plain rules, on small texts made up for the tests."""

import os
import random
import time

import pytest
from pyspark.sql import functions as F

from tripflow.llm import quality
from tripflow.llm.bpe import encode_documents
from tripflow.llm.chat import CONTENT, format_conversations, read_learned, read_turns
from tripflow.llm.components import components
from tripflow.llm.decontamination import contamination
from tripflow.llm.frames import cut, release
from tripflow.llm.language import TRAINING_DOCS, _sample, identify_languages
from tripflow.llm.licenses import notices, scan_licenses
from tripflow.llm.line_dedup import remove_boilerplate
from tripflow.llm.near_duplicates import near_duplicates
from tripflow.llm.neighbours import nearest_neighbours
from tripflow.llm.passages import chains, shared_passages
from tripflow.llm.quality import judge

DOCS = "doc_id long, text string, lang string, source string, centre string, label int, key int, band int"


def words(n, seed):
    draw = random.Random(seed)
    return [f"w{draw.randrange(3000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, odd texts, and extra columns with names that operators use inside."""
    base = words(200, 1)
    near = [*base[:100], "changed", *base[101:]]
    texts = [" ".join(base), " ".join(near), " ".join(base), " ".join(words(200, 2)), "", None, "one", "One", "  \n ", " ".join(words(30_000, 3))]
    rows = [(i, text, "en", f"s{i}", "x", 1, 2, 3) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, " ".join(base), None, None, None, None, None, None)], DOCS)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {row["node"]: row["label"] for row in components(links).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_release_frees_shuffle_files_at_once(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    release(spark)
    time.sleep(2)
    before = disk.getAllFiles().size()
    stored = cut(spark.range(100_000).repartition(7, "id").groupBy((F.col("id") % 1000).alias("k")).count())
    release(spark)
    time.sleep(2)
    assert disk.getAllFiles().size() <= before and stored.count() == 1000


def test_components_keep_the_estimated_size_small(spark):
    """Else the number that Spark keeps as the size of each step's result doubles its digits in the next."""
    links = spark.createDataFrame([(i, i + 1) for i in range(40)], "a long, b long")
    assert components(links)._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**500


def test_near_duplicates(docs):
    rows = near_duplicates(docs).collect()
    got = {(r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in rows}
    assert len(rows) == docs.count()
    assert {(0, 196, 0, True), (1, 196, 0, False), (2, 196, 0, False), (3, 196, 3, True), (4, 0, 4, True), (5, 0, 5, True)} <= got
    assert {(6, 1, 6, True), (7, 1, 6, False), (8, 0, 8, True), (None, 196, 0, False)} <= got


def test_edited_copies_are_linked_as_by_comparing_all_pairs(spark):
    draw, base = random.Random(5), words(150, 4)
    texts = []
    for _ in range(80):
        text = list(base)
        for place in draw.sample(range(150), draw.randrange(1, 12)):
            text[place] = f"edit{draw.randrange(10**6)}"
        texts.append(text[: draw.randrange(110, 151)])
    sets = [{tuple(text[i : i + 5]) for i in range(len(text) - 4)} for text in texts]
    lowest = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            lowest[i] = min(lowest[j] for j, b in enumerate(sets) if 100 * len(a & b) >= 75 * len(a | b))
    assert len(set(lowest)) > 5
    rows = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates(rows).collect()} == dict(enumerate(lowest))


def test_contamination(spark, docs):
    inside = " ".join(words(200, 2)[50:65])
    items = spark.createDataFrame([(9, inside.upper()), (10, inside), (11, "one"), (12, None), (13, "")], "item_id long, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in contamination(docs, items).collect()}
    assert got[3] == (200, 15, ["10", "9"])
    assert got[6] == got[7] == (1, 1, ["11"])
    assert got[5] == (0, 0, [])
    assert {r["n_hit"] for r in contamination(docs, items.limit(0)).collect()} == {0}


def test_boilerplate_is_removed_and_copies_stay(spark):
    page = [(i, f"own text number {i} of this page\nSubscribe now\n", f"s{i % 12}") for i in range(24)]
    copies = [(100 + i, "a copied text\nof two lines", f"s{i}") for i in range(12)]
    few = [(200 + i, f"another long text of its own {i}\nseen on nine sites", f"s{i % 9}") for i in range(18)]
    table = spark.createDataFrame([*page, *copies, *few, (300, None, None), (301, "", "s1")], "doc_id long, text string, source string")
    got = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in remove_boilerplate(table).collect()}
    assert got[5] == ("own text number 5 of this page\n", 1)
    assert got[100] == ("a copied text\nof two lines", 0)
    assert got[200][1] == 0 and got[300] == (None, 0) and got[301] == ("", 0)


def test_a_long_menu_is_removed_from_a_short_page(spark):
    menu = "\n".join(f"a long entry of the menu, number {i}" for i in range(20))
    table = spark.createDataFrame([*[(i, f"{menu}\nown {i}", f"s{i}") for i in range(12)], (20, f"{menu}\n ", "s1")], "doc_id long, text string, source string")
    got = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in remove_boilerplate(table).collect()}
    assert got == {**{i: (f"own {i}", 20) for i in range(12)}, 20: (f"{menu}\n ", 0)}


def test_licenses(spark):
    filler = " ".join(words(500, 4))
    texts = [f"{filler} released under the MIT license. {filler}", filler, None, "Licensed under CC BY-NC 4.0."]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["licenses"] for r in scan_licenses(table, notices(spark)).collect()}
    assert got == {0: ["MIT"], 1: [], 2: [], 3: ["CC-BY-NC-4.0"]}


def test_standard_license_texts_and_headers(spark):
    filler = " ".join(words(200, 4))
    gnu = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    mit = """Copyright (c) 2020 A. Person. Permission is hereby granted, free of charge, to any person obtaining a copy
        of this software and associated documentation files (the "Software"), to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies."""
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
        distribution. {}THIS SOFTWARE IS PROVIDED BY THE AUTHORS"""
    third = """3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote products
        derived from this software without specific prior written permission. """
    expected = {
        mit: "MIT",
        bsd.format(third): "BSD-3-Clause",
        bsd.format(""): "BSD-2-Clause",
        gnu.format("General", 3): "GPL-3.0",
        gnu.format("General", 2): "GPL-2.0",
        gnu.format("Affero General", 3): "AGPL-3.0",
        gnu.format("Lesser General", "2.1"): "LGPL-2.1",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "CC-BY-NC-4.0",
    }
    table = spark.createDataFrame([(i, f"{filler[i:]} {text} {filler}") for i, text in enumerate(expected)], "doc_id long, text string")
    got = {r["doc_id"]: r["licenses"] for r in scan_licenses(table, notices(spark)).collect()}
    assert got == {i: [license] for i, license in enumerate(expected.values())}


def test_tokens_equal_those_of_the_library(docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    odd = docs.sparkSession.createDataFrame([(50, "It's ΑΣ <|endoftext|> 12½ İ 日本 " + "*" * 3000 + "\x1c á")], "doc_id long, text string")
    rows = docs.select("doc_id", "text").union(odd)
    expected = []
    for row in rows.collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        expected.append((row["doc_id"] or -1, b"".join(i.to_bytes(4, "little") for i in ids), library.decode(ids, skip_special_tokens=False)))
    got = [(r["doc_id"] or -1, bytes(r["ids"]), r["decoded"]) for r in encode_documents(rows, path).collect()]
    assert sorted(got) == sorted(expected)


def test_language_and_quality(spark):
    kinds = {"aa": ["bara", "tolo", "miku", "sena", "the"], "bb": ["xyrk", "qwol", "zzik", "vrun", "der"]}
    draw = random.Random(6)
    rows = [(i, " ".join(draw.choice(kinds[lang]) + draw.choice(["", "ra", "ki"]) for _ in range(60)), lang) for i in range(120) for lang in [list(kinds)[i % 2]]]
    rows += [(500, None, "aa"), (501, "12 ...", "aa"), (502, "#%%# @@!! " * 20, "aa")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r["lang_pred"] for r in identify_languages(table, F.col("doc_id") % 4 != 2).collect()}
    assert all(got[i] == lang for i, _, lang in rows[:120]) and got[500] == got[501] == "und"
    verdicts = {r["doc_id"]: r["accepted"] for r in judge(table, table.where("doc_id < 100").select("doc_id")).collect()}
    assert not verdicts[502] and verdicts[500] and sum(verdicts[i] for i in range(120)) >= 117


def test_languages_beside_empty_texts(spark):
    kinds = {"aa": ["bara", "tolo", "miku"], "bb": ["xyrk", "qwol", "zzik"]}
    draw = random.Random(7)
    texts = [(" ".join(draw.choice(kinds[lang]) for _ in range(30)), lang) for _ in range(40) for lang in kinds]
    rows = [(None, None), ("", None), *[row for pair in texts for row in (pair, ("", None), (None, None), ("12", None))]]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string").coalesce(1)
    for row in identify_languages(table, F.lit(True)).collect():
        expected = rows[row["doc_id"]][1]
        assert row["lang_pred"] == (expected or "und") and (row["score"] > 0.9) == bool(expected)


def test_a_divided_model_gives_the_same_scores(spark, monkeypatch):
    texts = spark.createDataFrame([(i, " ".join(words(40, i))) for i in range(60)] + [(99, "#@! \u00e9" * 9), (100, None)], "doc_id long, text string")
    model = quality.train(texts.where("doc_id < 50"))
    whole = {row["doc_id"]: row["loss"] for row in quality.score(texts, model).collect()}
    monkeypatch.setattr(quality, "SHARD_ROWS", model.count() // 4)
    parts = {row["doc_id"]: row["loss"] for row in quality.score(texts, model).collect()}
    assert parts == pytest.approx(whole, rel=1e-5) and len(whole) == 62


def test_copies_do_not_crowd_out_other_training_texts(spark):
    rows = [("aa", "one text")] * 2000 + [("aa", f"text {i}") for i in range(400)] + [("bb", "a copy")] * 600
    got = _sample(spark.createDataFrame(rows, "lang string, text string"))
    assert len(set(got["aa"])) == len(got["aa"]) == TRAINING_DOCS and got["bb"] == ["a copy"]


def test_shared_passages(spark):
    passage = words(90, 7)
    changed = [*passage[:30], "new", *passage[31:]]
    texts = [words(100, 8) + passage + words(50, 9), words(60, 10) + changed, words(300, 11), [], words(20, 12) + passage[:40]]
    table = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)] + [(9, None)], "doc_id long, text string")
    (row,) = shared_passages(table).collect()
    assert (row["doc_id"], row["start"], row["n_words"], row["first_doc_id"], row["first_start"]) == (1, 60, 90, 0, 100)


def test_a_passage_with_every_fifth_word_changed(spark):
    passage = words(100, 20)
    changed = [f"new{i}" if i % 5 == 4 else word for i, word in enumerate(passage)]
    texts = [words(80, 21) + passage + words(40, 22), words(30, 23) + changed + words(70, 24)]
    table = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    (row,) = shared_passages(table).collect()
    assert (row["doc_id"], row["start"], row["n_words"], row["first_start"]) == (1, 30, 99, 80)


def test_a_passage_whose_halves_stand_in_an_earlier_document(spark):
    passage = words(60, 30)
    texts = {1: passage[:30] + words(40, 31), 2: words(40, 32) + passage[30:], 100: words(50, 33) + passage, 200: passage + words(50, 34)}
    table = spark.createDataFrame([(i, " ".join(text)) for i, text in texts.items()], "doc_id long, text string")
    (row,) = shared_passages(table).collect()
    assert (row["doc_id"], row["start"], row["n_words"], row["first_doc_id"], row["first_start"]) == (200, 0, 60, 100, 50)


@pytest.mark.parametrize("apart", [True, False])
def test_a_changed_passage_whose_phrases_all_stand_in_earlier_places(spark, apart):
    """The first places of its phrases are scattered over another document, or over the start of the same one."""
    passage = words(80, 40)
    changed = [f"new{i}" if i % 12 == 11 else word for i, word in enumerate(passage)]
    scattered = [word for i in range(75, -1, -5) for word in passage[i : i + 9] + words(5, 400 + i)]
    whole = words(30, 41) + passage + words(30, 42)
    texts = {1: scattered, 2: whole} if apart else {2: scattered + whole}
    texts[3] = words(50, 43) + changed
    table = spark.createDataFrame([(i, " ".join(text)) for i, text in texts.items()], "doc_id long, text string")
    (row,) = shared_passages(table).collect()
    first_start = 30 if apart else len(scattered) + 30
    assert (row["doc_id"], row["start"], row["n_words"], row["first_doc_id"], row["first_start"]) == (3, 50, 80, 2, first_start)


def test_chains_are_ordered_and_broken_by_long_gaps():
    assert sorted(chains([0, 10, 20, 500], [5, 15, 1, 505])) == [[0, 1], [2], [3]]


def test_chat_round_trip(spark):
    # Made-up turns that quote control strings.
    texts = ["<|end|> a <\\| b", "x<|role|>y<", None]
    part = [("image", None, "i.png", 56, 28, None, None)]
    rows = [(1, i, "assistant" if i else "user", [("text", text, None, None, None, None, None), *part]) for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, f"conv_id long, turn int, role string, content {CONTENT}")
    (row,) = format_conversations(table).select(
        read_turns(F.col("formatted")).alias("turns"), read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"), "attachments"
    ).collect()
    assert [t["text"] for t in row["turns"]] == [f"{text or ''}<|image|>" for text in texts]
    assert row["learned"] == "x<|role|>y<<|image|><|image|>"
    assert [(a["ref"], a["tokens"]) for a in row["attachments"]] == [("i.png", 2)] * 3


def test_nearest_neighbours_ties_and_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (3, [2.0, 0.0]), (2, [1.0, 0.0]), (1, [0.0, 1.0]), (4, None), (5, [0.0, 0.0]), (6, [float("nan"), 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, F.col("vec_id") == 0, 2).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(2, 1.0), (3, 1.0)]


def test_neighbours_equal_those_of_all_pairs(spark):
    draw = random.Random(8)
    vectors = {i: [draw.gauss(0, 1) for _ in range(6)] for i in range(400)}
    vectors |= {1000 + i: vectors[i] for i in range(5)}
    scaled = [(i, [x * (1e200, 1.0, 1e-200)[i % 3] for x in vector]) for i, vector in vectors.items()]
    got = nearest_neighbours(spark.createDataFrame(scaled, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0)
    rows = {(row["query_id"], row["rank"]): (row["vec_id"], row["score"]) for row in got.collect()}
    agreeing = 0
    for query in (i for i in vectors if i % 20 == 0):
        def cosine(i, q=vectors[query]):
            v = vectors[i]
            return sum(a * b for a, b in zip(q, v, strict=True)) / (sum(a * a for a in q) * sum(b * b for b in v)) ** 0.5
        best = sorted((-round(cosine(i), 9), i) for i in vectors if i != query)[:5]
        for rank, (score, vec_id) in enumerate(best, 1):
            agreeing += rows[query, rank][0] == vec_id and abs(rows[query, rank][1] + score) < 1e-8
    assert agreeing >= 0.95 * len(rows) and len(rows) == 5 * sum(i % 20 == 0 for i in vectors)


@pytest.mark.parametrize("changed", [0.0, 0.1, 0.2])
def test_changed_passages_are_found(spark, changed):
    draw = random.Random(int(changed * 10))
    rows, planted = [], {}
    for i in range(60):
        passage = words(80, 1000 + i)
        rows.append((i, " ".join(words(30, 2000 + i) + passage)))
        edited = [f"new{draw.randrange(10**6)}" if draw.random() < changed else word for word in passage]
        rows.append((100 + i, " ".join(edited + words(30, 3000 + i))))
        # An aligned stretch that agrees well enough exists, found by trying all of them.
        same = [a == b for a, b in zip(passage, edited, strict=True)]
        planted[100 + i] = any(sum(same[a:b]) >= 0.8 * (b - a) for a in range(31) for b in range(a + 50, 81))
    got = {(row["doc_id"], row["first_doc_id"]) for row in shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    expected = {(i, i - 100) for i, there in planted.items() if there}
    assert got <= {(i, i - 100) for i in planted} and len(got & expected) >= 0.9 * len(expected) > 30


def test_texts_of_one_repeated_word(spark):
    table = spark.createDataFrame([(1, "spam " * 900), (2, f"{' '.join(words(70, 1))} {'spam ' * 400}")], "doc_id long, text string")
    covered = {place for row in shared_passages(table).collect() for place in range(row["start"], row["start"] + row["n_words"])}
    assert covered == set(range(70, 470))


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    for found in (near_duplicates(none), contamination(none, items), remove_boilerplate(none), scan_licenses(none, notices(spark)), shared_passages(none), judge(none, none), identify_languages(none, F.lit(True))):
        assert found.count() == 0
