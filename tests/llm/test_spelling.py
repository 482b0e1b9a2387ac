"""Spelling variants against comparing all words. All words are made up."""

import itertools
import random
from collections import Counter

from tripflow.llm.spelling import count_words, near_words, pivots, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same:] == b[same + 1 :])


def made_up_words(seed, letters, count):
    draw = random.Random(seed)
    words = set()
    while len(words) < count:
        word = "".join(draw.choice(letters) for _ in range(draw.randrange(6, 12)))
        words.add(word)
        for _ in range(3):
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", letters[0], word[at] + letters[1]]) + word[at + 1 :]
            if len(word) >= 6:
                words.add(word)
    return sorted(words)


def test_all_pairs_are_found(spark):
    for seed, letters in ((1, "ab"), (2, "abcé"), (3, "abcdefghijklmnop")):
        words = made_up_words(seed, letters, 400)
        got = [tuple(row) for row in near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()]
        assert len(got) == len(set(got))
        assert set(got) == {(a, b) for a, b in itertools.product(words, words) if abs(len(a) - len(b)) < 2 and one_edit(a, b)}


def test_pivots_are_the_rarest_apart():
    draw = random.Random(4)
    for _ in range(300):
        grams = sorted((place, draw.randrange(9)) for place in draw.sample(range(9), 3))
        costs = {a + b for (i, a), (j, b) in itertools.combinations(grams, 2) if j - i > 1}
        chosen = pivots(grams)
        assert chosen[1] - chosen[0] > 1 and sum(dict(grams)[place] for place in chosen) == min(costs)


def test_forms_lead_to_roots(spark):
    draw = random.Random(5)
    counts = {word: int(draw.paretovariate(0.3)) % 100_000 + 5 for word in made_up_words(6, "abcd", 500)}
    rows = {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if abs(len(word) - len(other)) < 2 and one_edit(word, other))
        form = near[0] if near and -near[0][0] >= 5 * n else (None, None)
        rows[word] = [n, len(near), form[1], form[0] and -form[0]]
    for word, row in rows.items():
        root = word
        while rows[root][2]:
            root = rows[root][2]
        row.append(root)
    got = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {row["word"]: list(row[1:]) for row in got} == rows and len(got) == len(rows)
    assert any(rows[row[2]][2] for row in rows.values() if row[2])  # forms of forms


def test_words_are_counted_in_all_texts(spark):
    texts = [None, "", "Straßen-straßen ÉTÉS12étés strassen", "strassen " * 3, "x" * 300_000, "one two", "short " * 9, "letters,Letters", "LETTERS\nletters", "letters"]
    got = count_words(spark.createDataFrame([(text, 1) for text in texts] * 2, "text string, n int"))
    assert {tuple(row) for row in got.collect()} == {("strassen", 8), ("letters", 10)}
    assert spelling_variants(got.limit(0)).count() == 0
    assert Counter(row["root"] for row in spelling_variants(got).collect()) == {"strassen": 1, "letters": 1}
