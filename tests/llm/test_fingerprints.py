"""Fingerprints against the passage sets that they stand for."""

import hashlib

import numpy as np
import pyarrow as pa

from emporium.llm.fingerprints import compare_with_edits, fingerprints, likeness, passages, read_fingerprints, stored_tables


def test_peeling_finds_the_exact_likeness():
    draw = np.random.default_rng(2)
    texts = [" ".join(draw.choice(["a", "bb", "ccc", "dé", "e"], n)) for n in (0, 1, 5, 80, 900, 4000)] + ["x x x x " * 50]
    left = passages(pa.array(texts * len(texts), pa.large_string()))
    right = passages(pa.array([t for t in texts for _ in texts], pa.large_string()))
    difference = stored_tables(left).minus(stored_tables(right))
    for got, a, b, c, d in zip(likeness(left, right, difference), left[1], left[1][1:], right[1], right[1][1:]):
        one, two = set(left[0][a:b].tolist()), set(right[0][c:d].tolist())
        assert len(one) == b - a
        assert abs(got - (len(one & two) / len(one | two) if one | two else 1)) < 1e-12


def test_stored_fingerprints_tell_how_texts_differ():
    words = [f"w{k}" for k in range(300)]
    texts = [" ".join(words[:200] + words[cut:cut + 100]) for cut in range(200)]
    found = passages(pa.array(texts, pa.large_string()))
    first = passages(pa.array(texts[:1] * len(texts), pa.large_string()))
    left, right = (read_fingerprints(fingerprints(stored_tables(x))) for x in (first, found))
    gone, added, solved = left.minus(right).peel(len(texts))
    assert solved.mean() > 0.9
    sets = [set(found[0][a:b].tolist()) for a, b in zip(found[1], found[1][1:])]
    for k in np.flatnonzero(solved):
        assert (gone[k], added[k]) == (len(sets[0] - sets[k]), len(sets[k] - sets[0]))


def test_next_text_and_edits(spark):
    texts = {k: f"text {k} é " * (k % 9) + f"end of {k % 4}" for k in range(0, 300, 3)} | {5: None, 7: "", 8: "same as this", 10: "same as this"}
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, range int").repartition(5)
    found = {r.doc_id: r for r in compare_with_edits(docs).collect()}
    order = sorted(texts, reverse=True)
    assert len(found) == len(texts)
    for k, following in zip(order, order[1:] + order[:1]):
        own, after = texts[k] or "", texts[following] or ""
        third = len(own) // 3
        edited = own[:len(own) - third] + after[:third]
        assert (found[k].n_chars, found[k].edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= found[k].near_next <= 1 and (edited != own or found[k].near_edited == 1)
    assert found[8].fingerprint == found[10].fingerprint != found[7].fingerprint == found[5].fingerprint


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert compare_with_edits(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a"), (None, None), (2, "b c"), (2, "b c"), (2, "d")]
    assert compare_with_edits(spark.createDataFrame(rows, schema)).count() == 5
    assert compare_with_edits(spark.createDataFrame(rows[:1], schema)).first().near_next == 1
