"""The whole pipeline on a few texts, odd ones and clashing column names included."""

import os
import random
from pathlib import Path

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif(not (Path(os.environ.get("TOKENIZER_DIR", "")) / "byte_bpe_50k.json").is_file(), reason="needs a tokenizer file")

EXTRA = ("kept", "n_removed", "n_bytes", "n_spans", "score", "others", "carried")


def made_up_documents():
    """Invented texts: clean ones, shouted ones, ones with an insult, copies and a shared passage (all made up for the test)."""
    draw = random.Random(4)
    words = [draw.choice("bcdfg") + draw.choice("aeiou") + draw.choice("lmnrst") + draw.choice("aeiou") for _ in range(900)]
    passage = " ".join(draw.choices(words, k=60))
    rows, kinds = [], {}
    for k in range(200):
        text = draw.choices(words, k=80)
        kinds[k] = ("clean", "shouted", "toxic", "clean", "sharing")[k % 5]
        if kinds[k] == "shouted":
            text = [w.upper() + "!!" for w in text]
        if kinds[k] == "toxic":
            text[7] = text[40] = "zzgrobian"
        rows.append((k, " ".join(text) + (f" {passage}" if kinds[k] == "sharing" else "")))
    return rows + [(200, rows[0][1]), (201, rows[3][1] + " end"), (0, rows[0][1])], kinds


def test_stages_take_effect(spark, tmp_path):
    rows, kinds = made_up_documents()
    odd = [(900, None), (901, ""), (902, "é"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, len(t or ""), *["x"] * len(EXTRA)) for i, t in rows + odd],
                                 f"doc_id long, text string, n_chars long, {', '.join(f'{c} string' for c in EXTRA)}")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, int(kind != "shouted"), int(kind == "toxic")) for k, kind in kinds.items()],
                          "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept, columns = spark.read.parquet(f"{tmp_path}/documents.parquet"), docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == columns, name
    texts = {r.doc_id: r for r in kept.collect()}
    found = {i: kinds[i] for i in texts if i in kinds}
    assert set(found.values()) == {"clean", "sharing"}
    assert len(found) >= 0.95 * sum(kind in ("clean", "sharing") for kind in kinds.values())
    assert 200 not in texts and 201 not in texts
    whole = dict(rows)
    for i, kind in found.items():
        assert texts[i].n_chars == len(texts[i].text) and texts[i].kept == "x"
        assert (texts[i].text == whole[i]) == (kind == "clean")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(texts)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
