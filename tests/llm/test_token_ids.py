"""Ids put together from words against the tokenizer's own ids for whole texts."""

import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from emporium.llm import token_ids
from emporium.llm.token_ids import TokenEncoder

PATH = str(Path(os.environ.get("TOKENIZER_DIR", "")) / "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not Path(PATH).is_file(), reason="needs a tokenizer file")
WHOLE = Tokenizer.from_file(PATH) if Path(PATH).is_file() else None
ENCODER = TokenEncoder(PATH, capacity=40) if WHOLE else None


def check(texts):
    ids, starts = ENCODER.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [
        WHOLE.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_plain_and_odd_texts():
    check([None, "", " ", "Hello there, it's <|endoftext|> 3² m² x²3", "a  b", "end \n", "a\n b\n", "\0 \0x", "naïve Ωmega привет x",
           "don't 'll", "a  b", "tab\t c", "x" * 3000, "Été éa9 ₂3"])


def test_runs_of_white_space():
    check(["a   b", "   ", "a  ", "   a", "a \n  b", "a\n \n b   ", "\u3000 \u3000 a", "a \x85  b", "\x1c  \x1c a"])


def test_bytes_shared_with_white_space():
    check(["à  « a", "à « \xa0 é", "あ あ  あ", "\u3000 あ \u2003", "при вет \x85 à", " é×a ÷ Ã a×", "a", " ", "", "é", " <|endoftext|> a  b", "b"])


def test_a_repeated_word_is_looked_up_once(monkeypatch):
    looked_up = []
    numbers = token_ids._numbers
    monkeypatch.setattr(token_ids, "_numbers", lambda table, keys: looked_up.extend(keys) or numbers(table, keys))
    texts = ["some words, and more words. " * 20] * 50
    check(texts)
    assert 0 < len(looked_up) < 20


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from(" \n'sadé²9Ω,. "), st.characters(exclude_categories=["Cs"])), max_size=30), max_size=4))
def test_any_text(texts):
    check(texts)
