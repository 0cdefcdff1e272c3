"""Packing of token sequences for training, balanced by what attention will cost.

A sequence of documents costs time linear in its tokens, plus quadratic in each piece, because
tokens attend within their own piece. Full-length pieces are sequences of their own. The rest of
each document is assigned, longest first, to the cheapest sequence that still has room for it; what
fits nowhere whole is cut to fill the gaps. Every task packs its own documents in groups, so
nothing is shuffled, and what is left at a task's end goes into sequences of power-of-two length,
which need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.token_files import token_batches
from emporium.llm.token_ids import SharedEncoder

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, quadratic: float = 1 / 512) -> DataFrame:
    """Assign every token of every text to a place in a sequence of at most ``capacity`` tokens.

    Texts are tokenized with the ``tokenizers`` file ``tokenizer`` and end with id 0; a null text
    is empty and has that id alone. A piece of n tokens costs ``n + quadratic * n * n``. Returns one row for each piece:
    ``doc_id``, ``start`` (tokens of its document before it), ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (place in the sequence) and ``ids`` (32-bit,
    little-endian). Repeated rows are packed each on their own; a null ``doc_id`` stays null.
    """

    shared = docs.sparkSession.sparkContext.broadcast(SharedEncoder(tokenizer))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 36
        left: list[tuple] = []  # pieces of a task's last, unfilled sequences: (doc_id, start, doc_tokens, ids)
        for ids, starts, doc_ids in token_batches(batches, shared.value.encoder):
            pieces = left
            rows = []
            for doc_id, a, b in zip(doc_ids.to_pylist(), starts.tolist(), starts[1:].tolist()):
                size = b - a
                whole = size - size % capacity
                for at in range(0, whole, capacity):
                    rows.append((doc_id, at, size, ids[a + at:a + at + capacity], sequence, 0))
                    sequence += 1
                if size > whole:
                    pieces.append((doc_id, whole, size, ids[a + whole:b]))
            count = sum(len(p[3]) for p in pieces) // capacity
            packed, left = fill(pieces, count, capacity, quadratic)
            for number, piece, offset in packed:
                rows.append((*piece, sequence + number, offset))
            sequence += count
            yield _batch(rows)
        rows = []
        for number, piece, offset in powers_of_two(left):
            rows.append((*piece, sequence + number, offset))
        yield _batch(rows)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SCHEMA)


def fill(pieces: list[tuple], count: int, capacity: int, quadratic: float) -> tuple[list[tuple], list[tuple]]:
    """Fill ``count`` sequences to the last token; returns the places taken and the pieces left."""
    cost, room = np.zeros(count), np.full(count, capacity)
    placed, waiting = [], []
    for piece in sorted(pieces, key=lambda p: -len(p[3])):
        size = len(piece[3])
        fits = np.where(room >= size, cost, np.inf) if count else np.zeros(0)
        best = int(fits.argmin()) if count else 0
        if not count or fits[best] == np.inf:
            waiting.append(piece)
            continue
        placed.append((best, piece, capacity - int(room[best])))
        room[best] -= size
        cost[best] += size + quadratic * size * size
    for number in np.argsort(cost, kind="stable").tolist():
        while room[number]:
            doc_id, start, total, ids = waiting.pop()
            here, rest = ids[:room[number]], ids[room[number]:]
            placed.append((number, (doc_id, start, total, here), capacity - int(room[number])))
            room[number] -= len(here)
            if len(rest):
                waiting.append((doc_id, start + len(here), total, rest))
    return placed, waiting


def powers_of_two(pieces: list[tuple]) -> Iterator[tuple]:
    """Lay the pieces end to end in sequences whose lengths are the binary digits of their total."""
    total = sum(len(p[3]) for p in pieces)
    sizes = [1 << k for k in range(total.bit_length()) if total >> k & 1]
    number, used = 0, 0
    for doc_id, start, size, ids in pieces:
        while len(ids):
            here = ids[:sizes[-1] - used]
            yield number, (doc_id, start, size, here), used
            used, start, ids = used + len(here), start + len(here), ids[len(here):]
            if used == sizes[-1]:
                sizes.pop()
                number, used = number + 1, 0


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    data = [row[3].astype("<u4").tobytes() for row in rows]
    columns = [[row[0] for row in rows], [row[1] for row in rows], [len(row[3]) for row in rows],
               [zlib.crc32(x) for x in data], [row[2] for row in rows], [row[4] for row in rows], [row[5] for row in rows]]
    return pa.record_batch([*(pa.array(c, pa.int64()) for c in columns), pa.array(data, pa.binary())],
                           ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])
