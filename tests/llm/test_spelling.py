"""Near words against a comparison of all pairs."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from emporium.llm import spelling
from emporium.llm.spelling import running_words, spelling_variants


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words, min_length, min_count, ratio):
    counts = {w: n for w, n in Counter(w for w in words if w and len(w) >= min_length).items() if n >= min_count}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v.encode())) if near[w] else None for w in counts}
    form = {w: v if v and counts[v] >= ratio * counts[w] else None for w, v in form.items()}
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


def made_up_words(seed, letters, lengths):
    """Random words with repeated letters, misspelt copies and a few frequent ones (made up for the test)."""
    draw = random.Random(seed)
    words = ["".join(draw.choices(letters, k=draw.choice(lengths))) for _ in range(150)]
    for word in words[:100]:
        i = draw.randrange(len(word))
        words += [word[:i] + word[i + 1:], word[:i] + word[i] + word[i:], word[:i] + draw.choice(letters) + word[i + 1:]]
    return [w for w in words for _ in range(draw.choice([1, 2, 3, 3, 9, 40, 400]))]


@pytest.mark.parametrize("letters,lengths,group_letters", [
    ("ab", [3, 4, 5, 6, 7, 8], 200_000), ("ab", [3, 4, 6, 8], 20), ("aé\U0001d4d0xyz", [1, 2, 5, 7, 12, 40], 200_000), ("abc", [9, 10, 11], 60)])
def test_finds_all_near_words_once(spark, monkeypatch, letters, lengths, group_letters):
    monkeypatch.setattr(spelling, "GROUP_LETTERS", group_letters)
    words = made_up_words(len(lengths), letters, lengths)
    found = spelling_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int"), min_length=2, ratio=3).collect()
    assert len(found) == len({r.word for r in found})
    assert {tuple(r) for r in found} == expected(words, 2, 2, 3)


def test_forms_are_followed_to_the_last(spark):
    words = ["colour"] * 200 + ["colours"] * 20 + ["colourss"] * 2 + [None, "", "lonely"]
    rows = {r.word: r for r in spelling_variants(spark.createDataFrame([(w,) for w in words], "word string"), 3, 1).collect()}
    assert (rows["colourss"].form, rows["colourss"].root, rows["colourss"].form_n) == ("colours", "colour", 20)
    assert (rows["lonely"].form, rows["lonely"].root, rows["lonely"].n_near) == (None, "lonely", 0)
    assert set(rows) == {"colour", "colours", "colourss", "lonely"}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "Über ÄRGER-x2y\n"), (1, None), (None, ""), (3, "Z" * 300_000)], "doc_id long, text string").withColumn("word", F.lit(1))
    assert sorted(r.word for r in running_words(docs).collect()) == ["x", "y", "z" * 300_000, "Ärger", "Über"]
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
    long = ["q" * 300_000] * 30 + ["q" * 299_999] * 2
    row = spelling_variants(spark.createDataFrame([(w,) for w in long], "word string")).orderBy("n").first()
    assert row.form == "q" * 300_000 and row.n_near == 1
