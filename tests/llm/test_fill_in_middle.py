"""Rearranged texts against plain regular expressions, and exact restoring."""

import hashlib
import random
import re

from emporium.llm import fill_in_middle as fim
from emporium.llm.fill_in_middle import fill_in_middle, restored_text
from pyspark.sql import functions as F

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_at_the_drawn_units_and_restores(spark, monkeypatch):
    monkeypatch.setattr(fim, "BLOCK", 16)
    draw = random.Random(5)
    texts = [None, "", " ", "\n\t ", "a", " a", "a ", "é", "<P>", "x <M> y", "<", "a<P b<", "\x00\x1f a b c", "w" * 5000, "w " * 5000, " " * 3000 + "é"]
    texts += ["".join(draw.choices("ab é\n漢😀<P>", k=draw.randint(0, 400))) for _ in range(300)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, "same id", "x"), (3, "same id", "x"), (None, "no id at all", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    arranged = fill_in_middle(docs.repartition(3)).withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    assert sorted((tuple(r)[:6] for r in arranged), key=repr) == sorted((expected(i, t) for i, t, _ in rows), key=repr)
    assert sorted(r.restored for r in arranged) == sorted(t or "" for _, t, _ in rows)
    assert {r.form for r in arranged} == {"plain", "psm", "spm"}


def test_no_rows(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
