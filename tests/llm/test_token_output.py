"""Token files read back exactly, and packed pieces that cover every token once."""

import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from emporium.llm.packing import pack_documents
from emporium.llm.token_files import LONGEST, canonical_codes, code_lengths, decode, decoding_table, encode, read_token_files, write_token_files
from emporium.llm.workspace import Workspace

PATH = str(Path(os.environ.get("TOKENIZER_DIR", "")) / "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not Path(PATH).is_file(), reason="needs a tokenizer file")
TEXTS = [(7, "One two three. " * 300), (3, None), (3, ""), (None, "no id"), (9, "Straße, ñandú\n\n x"), (1, "word " * 2100), (8, "a")]


def docs(spark):
    rows = [(i, t, 1) for i, t in TEXTS] + [(100 + k, f"text {k} " * (k % 40), 2) for k in range(200)]
    return spark.createDataFrame(rows, "doc_id long, text string, tokens long").repartition(3), rows


def ids_of(text):
    return Tokenizer.from_file(PATH).encode(text or "", add_special_tokens=False).ids + [0]


@pytest.mark.parametrize("seen", [1, 2, 3, 3000])
def test_code_round_trip(seen):
    draw = np.random.default_rng(seen)
    ids = draw.zipf(1.3, 20_000) % seen
    counts = np.bincount(ids, minlength=5000)
    lengths = code_lengths(counts, LONGEST)
    assert lengths.max() <= LONGEST and np.array_equal(lengths > 0, counts > 0)
    assert (0.5 ** lengths[lengths > 0].astype(float)).sum() <= 1
    starts = np.array([0, 1, 1, 700, 20_000])
    words, first_word, offset = encode(canonical_codes(lengths), lengths, ids, starts)
    marks = np.concatenate([offset[a:b:128] for a, b in zip(starts, starts[1:])]).astype("<u4")
    assert np.array_equal(decode(decoding_table(lengths), words, marks, np.diff(starts), np.diff(first_word)), ids)


@needs_tokenizer
def test_files_read_back(spark):
    table, rows = docs(spark)
    path = Workspace(spark, "test").path
    write_token_files(table, PATH, path)
    found = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in found) == sorted((str(i), ids_of(t)) for i, t, _ in rows)
    assert [r.start for r in found] == np.cumsum([0] + [len(r.ids) // 4 for r in found])[:-1].tolist()


@needs_tokenizer
def test_packing_covers_every_token_once(spark):
    table, rows = docs(spark)
    pieces = pack_documents(table, PATH).collect()
    sequences = defaultdict(list)
    tokens = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        tokens[p.doc_id].append((p.start, p.ids))
        assert p.ids_crc32 == zlib.crc32(p.ids) and p.length == len(p.ids) // 4
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end == 1024 or (end < 1024 and end & (end - 1) == 0)
    for i, text, _ in rows:
        if i != 3:
            assert np.frombuffer(b"".join(x for _, x in sorted(tokens[i])), "<u4").tolist() == ids_of(text)
    assert tokens[3] == [(0, bytes(4))] * 2


@needs_tokenizer
def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    path = Workspace(spark, "test").path
    write_token_files(empty, PATH, path)
    assert read_token_files(spark, path).count() == 0 and pack_documents(empty, PATH).count() == 0
