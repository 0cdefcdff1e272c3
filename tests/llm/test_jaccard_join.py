"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import pytest

from emporium.llm import jaccard_join
from emporium.llm.jaccard_join import keep_one_of_each_group, near_duplicate_groups
from emporium.llm.workspace import Workspace


def expected(rows, words=5, percent=75):
    sets = []
    for _, text in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x20\x09-\x0D]+", folded)
        sets.append({tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc_id, _), g in zip(rows, group):
        least[g] = min(doc_id, least.get(g, doc_id))
    return sorted((doc_id, len(s), least[g]) for (doc_id, _), s, g in zip(rows, sets, group))


def made_up_rows(seed=5):
    """Copies with random edits of a few texts, so that many pairs lie close to the threshold."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = [(0, None), (1, ""), (2, "  \n"), (3, "one Two"), (4, "ONE two"), (5, "one two three four five"),
            (6, "Été x"), (7, "été x")]
    shared = draw.choices(vocabulary, k=60)
    for base in range(6):
        text = draw.choices(vocabulary, k=draw.randint(30, 90)) + (shared if base % 2 else [])
        for _ in range(14):
            copy = list(text)
            for _ in range(draw.randint(0, 6)):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            rows.append((len(rows) + 10, " ".join(copy[draw.randint(0, 4):])))
    return rows + [(200, rows[20][1])]


@pytest.mark.parametrize("region_shingles", [400_000, 600])
def test_groups_equal_those_of_all_pairs(spark, region_shingles):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, size long, region string")
    found = near_duplicate_groups(docs.repartition(5), region_shingles=region_shingles)
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c"), (4, "a b c"), (4, "a b c"), (None, None)]
    found = near_duplicate_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [(4, 1, 4), (4, 1, 4), (None, 1, None), (None, 0, None)]))


def test_repeated_ids_lose_only_copies(spark):
    """Texts made up for the test: ``near`` is a copy of ``text`` with one more word."""
    text, other, third = (" ".join(f"{name}{k}" for k in range(40)) for name in "abc")
    near = text + " more"
    rows = [(1, text), (2, near), (2, other), (3, third), (3, third), (3, third + " more"), (3, "alone"), (4, ""), (4, ""), (None, text), (None, text)]
    kept = keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = sorted((r.doc_id or 0, r.text.removesuffix(" more")) for r in kept)
    assert found == sorted([(1, text), (2, other), (3, third), (3, "alone"), (4, ""), (0, text), (0, text)])


def test_stored_sets_are_shuffled_to_their_regions_only(spark, monkeypatch):
    plans, write = {}, Workspace.write

    def noted(self, df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return write(self, df, name)

    monkeypatch.setattr(Workspace, "write", noted)
    docs = spark.createDataFrame([(1, "a b c d e f g h"), (2, "a b c d e f g h i")], "doc_id long, text string")
    near_duplicate_groups(docs)
    assert plans["links1-0"].count("Exchange") == 1


def test_tables_shrink_to_what_is_needed(spark, monkeypatch):
    """The sketches go once they are added up, and only sets of large regions are kept to cut these."""
    dropped, kept = [], []
    drop, cut = Workspace.drop, jaccard_join._cut_into_rings
    monkeypatch.setattr(Workspace, "drop", lambda self, *names: dropped.extend(names) or drop(self, *names))
    monkeypatch.setattr(jaccard_join, "_cut_into_rings",
                        lambda regions, shingles, *more: kept.append(shingles.count()) or cut(regions, shingles, *more))
    large, small = (" ".join(f"{name}{k}" for k in range(60)) for name in "ab")
    rows = [(k, f"{large} {k}") for k in range(6)] + [(k, f"{small} {k}") for k in (6, 7)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), region_shingles=200)
    assert {r.doc_id: r.component_id for r in found.collect()} == dict.fromkeys(range(6), 0) | {6: 6, 7: 6}
    assert "profile" in dropped
    assert kept[0] == 6
