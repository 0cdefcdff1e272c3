"""Removed passages against a direct search for every window."""

import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from emporium.llm.repeated_spans import remove_repeats
from emporium.llm.workspace import Workspace


def expected(texts, window):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + window] for d in data for i in range(len(d) - window + 1))
    rows = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - window + 1):
            if seen[d[i:i + window]] > 1:
                gone[i:i + window] = b"\1" * window
        kept = bytes(c for c, g in zip(d, gone) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        rows.append((len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return rows


def test_removes_exactly_the_repeated_windows(spark):
    draw = random.Random(3)
    letters = "abcdeé "
    passage = "".join(draw.choices(letters, k=90))
    texts = [None, "", "short", "x" * 39, "x" * 40, "y" * 41, "ab" * 60, "abc" * 14 + "q"]
    for _ in range(60):
        own = "".join(draw.choices(letters, k=draw.randint(0, 200)))
        cut = draw.randint(0, 60)
        texts.append(own[:50] + passage[cut:cut + draw.randint(20, 80)] + own[50:])
    edited = list(texts[-1])
    edited[len(edited) // 2] = "!"
    texts += [texts[-1], "".join(edited), texts[9][3:]]
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, start string")
    found = remove_repeats(docs.repartition(4), window=40).withColumn("kept", F.sha2("kept", 256)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == expected(texts, 40)


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert remove_repeats(spark.createDataFrame([], schema)).count() == 0
    twice = spark.createDataFrame([(None, "z" * 250), (1, "k" * 199 + "m"), (1, "k" * 199 + "m")], schema)
    assert sorted(r.n_removed for r in remove_repeats(twice).collect()) == [200, 200, 250]


def test_windows_are_not_shuffled_together_with_runs(spark, monkeypatch):
    plans, write = {}, Workspace.write

    def noted(self, df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return write(self, df, name)

    monkeypatch.setattr(Workspace, "write", noted)
    remove_repeats(spark.createDataFrame([(1, "k" * 90), (2, "k" * 80 + "m")], "doc_id long, text string"), window=40)
    assert "anchor" in plans["cuts"] and "digit" not in plans["cuts"]
