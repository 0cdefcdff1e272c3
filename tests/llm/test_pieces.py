"""Pieces found by the shared forward pass against the SentencePiece library."""

import os
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emporium.llm.pieces import PieceModel, encode_pieces

PATH = str(Path(os.environ.get("TOKENIZER_DIR", "")) / "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not Path(PATH).is_file(), reason="needs a SentencePiece model")


@pytest.fixture(scope="module")
def models():
    from sentencepiece import SentencePieceProcessor

    return PieceModel(PATH, capacity=50), SentencePieceProcessor(model_file=PATH)


def check(models, texts):
    ours, library = models
    ids, starts = ours.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [library.encode(t or "") for t in texts]
    assert ours.decode(ids, starts) == [(t or "").replace("▁", " ").encode() for t in texts]


def test_words_and_odd_texts(models):
    draw = random.Random(1)
    stems = ["th", "er", "on", "ing", "ein", "ción", "é", "eaux", "un", "re", "a", "s", "12", ".", "!!", "ly"]
    check(models, ["".join(draw.choices(stems + [" "] * 4, k=60)) for _ in range(300)])
    check(models, [None, "", " ", "a   b \n\t x", "  lead", "trail  ", "漢字 😀 \0", "x" * 500, "Hello World, it's fine. " * 30])


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text(st.one_of(st.sampled_from(" \nthesaringé.,19"), st.characters(exclude_categories=["Cs"])), max_size=30), max_size=4))
def test_any_text(models, texts):
    check(models, [t.replace("▁", "_") for t in texts])


def test_table(spark):
    docs = spark.createDataFrame([(1, "One two", 5), (1, "One two", 5), (None, None, 5)], "doc_id long, text string, ids int")
    found = encode_pieces(docs, PATH).collect()
    assert sorted((str(r.doc_id), r.decoded, len(r.ids)) for r in found) == [("1", "One two", 2), ("1", "One two", 2), ("None", "", 0)]
    assert encode_pieces(docs.limit(0), PATH).count() == 0
