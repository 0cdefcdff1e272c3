"""Targets of a mix against a plain loop, and how near to them the drawn documents come."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from emporium.llm.mixing import cycle_weights, emit_copies, mix_sources, source_sizes, source_targets
from emporium.llm.workspace import Workspace


def plain_targets(sizes, weights, share, most):
    """Deal the total by weight, again and again among the sources that are not full."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full = set()
    while True:
        rest = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        targets = {s: most * sizes[s] if s in full else rest * weight[s] / open_weight for s in names}
        above = {s for s in names if targets[s] > most * sizes[s]} - full
        if not above:
            return targets
        full |= above


def mixed(spark, docs, share=1.5, most=2):
    sizes = cycle_weights(source_sizes(docs), (3, 1, 2), Workspace(spark, "mix"))
    return mix_sources(docs, source_targets(sizes, share, most), seed=7)


def test_sources_come_near_their_targets(spark):
    draw = random.Random(1)
    rows, texts = [], {}
    for source in ["b", "a", "Z", "é", "", None, "tiny", "hot"]:
        for _ in range(3000 if source == "hot" else 40):
            texts[len(rows)] = "w " * draw.choice([0, 1, 5, 30, 400])
            rows.append((len(rows), texts[len(rows)], source, 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found = mixed(spark, docs).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in found:
        assert r.size == len(r.text.split()) and 0 <= r.copies <= 2
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        longest[r.source] = max(longest[r.source], r.size)
    targets = plain_targets(sizes, (3, 1, 2), 1.5, 2)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    for source in sizes:
        assert abs(taken[source] - targets[source]) <= longest[source] + 0.02 * sizes[source]
    assert {(r.doc_id, r.copies) for r in mixed(spark, docs.repartition(5)).collect()} == {(r.doc_id, r.copies) for r in found}


def test_copies_are_emitted(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 2), (2, "c", "x", 0), (3, "d", "x", 1)], "doc_id long, text string, source string, copies int")
    assert sorted((r.doc_id, r.copy) for r in emit_copies(docs).collect()) == [(1, 0), (1, 1), (3, 0)]


def test_odd_rows(spark):
    schema = "doc_id long, text string, source string"
    assert mixed(spark, spark.createDataFrame([], schema)).count() == 0
    silent = spark.createDataFrame([(1, None, None), (1, "", "a"), (None, " \n", "a")], schema)
    assert [r.copies * r.size for r in mixed(spark, silent).collect()] == [0, 0, 0]
    whole = spark.createDataFrame([(1, "one two", None), (1, "one two", None)], schema)
    assert [r.copies for r in mixed(spark, whole, share=2).collect()] == [2, 2]
    assert mixed(spark, silent.unionAll(whole).withColumn("target", F.lit("x")), share=9).agg(F.sum(F.col("copies") * F.col("size"))).first()[0] == 8
