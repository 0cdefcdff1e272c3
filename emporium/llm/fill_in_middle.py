"""Rearranging documents for fill-in-the-middle training.

A text is cut at two of its word boundaries into prefix, middle and suffix, which are put in the order
suffix-prefix-middle or prefix-suffix-middle behind markers. The cuts are drawn as word numbers. To
find their places, each text is covered by blocks of fixed size, and a Fenwick tree over the blocks
holds how many words end and how many code points start in each. A descent by halving steps finds the
block of a cut and the counts before it, and only that block is searched for the boundary.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.byte_text import IS_SPACE, utf8_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Bytes of a block.
BLOCK = 1024

SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class BlockTree:
    """Fenwick tree over the blocks of a text, with two counts for each: word ends and code points."""

    def __init__(self, counts: np.ndarray) -> None:
        """``counts`` has one row for each block."""
        sums = np.zeros((len(counts) + 1, counts.shape[1]), dtype=np.int64)
        np.cumsum(counts, axis=0, out=sums[1:])
        place = np.arange(len(sums))
        self.nodes = sums - sums[place - (place & -place)]

    def find(self, word: int) -> tuple[int, int, int]:
        """Block in which the ``word``-th word ends (from 1), and the words and code points before it."""
        block, words, points = 0, 0, 0
        step = 1 << (len(self.nodes).bit_length() - 1)
        while step:
            ahead = block + step
            if ahead < len(self.nodes) and words + self.nodes[ahead, 0] < word:
                block = ahead
                words += int(self.nodes[ahead, 0])
                points += int(self.nodes[ahead, 1])
            step >>= 1
        return block, words, points


class CutFinder:
    """Places of word boundaries in one UTF-8 text.

    A unit is a word with the white space before it; white space at the end of a text is a unit too.
    """

    def __init__(self, data: np.ndarray, word_ends: np.ndarray, starts_point: np.ndarray) -> None:
        """``word_ends`` marks the last byte of each word, ``starts_point`` the first of each code point."""
        self.size, self.word_ends, self.starts_point = len(data), word_ends, starts_point
        blocks = np.arange(0, self.size, BLOCK)
        if len(blocks):
            counts = np.stack([np.add.reduceat(marks, blocks, dtype=np.int64) for marks in (word_ends, starts_point)], axis=1)
        else:
            counts = np.zeros((0, 2), dtype=np.int64)
        self.words, self.points = counts.sum(axis=0).tolist()
        self.units = self.words + int(self.size > 0 and not word_ends[-1])
        self.tree = BlockTree(counts)

    def end_of(self, unit: int) -> tuple[int, int]:
        """Bytes and code points up to the end of the ``unit``-th unit (from 1); 0 is the text's start."""
        if unit == 0:
            return 0, 0
        if unit > self.words:
            return self.size, self.points
        block, words, points = self.tree.find(unit)
        start = block * BLOCK
        end = start + int(np.flatnonzero(self.word_ends[start:start + BLOCK])[unit - words - 1]) + 1
        return end, points + int(np.count_nonzero(self.starts_point[start:end]))


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Rearrange about ``percent`` of the texts; of these, ``suffix_first_percent`` begin with the suffix.

    All choices depend on ``seed`` and ``doc_id`` alone. Returns for every row ``doc_id``, ``n`` (units),
    ``form`` (``plain``, ``psm`` or ``spm``), ``prefix_chars`` and ``middle_chars`` (code points; null if
    plain) and ``output``; other columns are dropped. A null text is empty. Empty texts and texts that
    hold one of the markers stay plain, so that ``restored_text`` is exact. Repeated rows are treated
    alike, and a null ``doc_id`` draws as an empty one.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for first, stop, data, bounds in utf8_slices(batch.column("text")):
                inside = ~IS_SPACE[data]
                ends = inside.copy()
                ends[:-1] &= ~inside[1:]
                inner = bounds[1:-1][bounds[1:-1] > 0] - 1
                ends[inner] = inside[inner]  # a word ends where its text does
                points = (data & 0xC0) != 0x80
                rows = [_rearrange(ids[first + i], data[a:b], ends[a:b], points[a:b], seed, percent, suffix_first_percent)
                        for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist()))]
                columns = list(zip(*rows))
                yield pa.record_batch(
                    [pa.array(ids[first:stop], pa.int64()), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()),
                     pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.int64()), pa.array(columns[4], pa.binary()).cast(pa.string())],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SCHEMA)


def _rearrange(doc_id: int | None, data: np.ndarray, word_ends: np.ndarray, starts_point: np.ndarray,
               seed: int, percent: int, suffix_first_percent: int) -> tuple:
    """Units, form, code points of prefix and middle, and the rearranged bytes of one text."""
    text = data.tobytes()
    cuts = CutFinder(data, word_ends, starts_point)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[at:at + 8], 16) for at in range(0, 32, 8)]
    marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]
    if not text or draws[2] % 100 >= percent or any(mark in text for mark in marks):
        return cuts.units, "plain", None, None, text
    low, high = sorted(draw % (cuts.units + 1) for draw in draws[:2])
    (a, prefix_points), (b, points) = cuts.end_of(low), cuts.end_of(high)
    prefix, suffix, middle = marks[0] + text[:a], marks[1] + text[b:], marks[2] + text[a:b]
    if draws[3] % 100 < suffix_first_percent:
        form, output = "spm", suffix + prefix + middle
    else:
        form, output = "psm", prefix + suffix + middle
    return cuts.units, form, prefix_points, points - prefix_points, output


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged, put together from its output and form."""
    head, middle = F.split_part(output, F.lit(MIDDLE), F.lit(1)), F.split_part(output, F.lit(MIDDLE), F.lit(2))
    prefix = F.split_part(F.split_part(head, F.lit(PREFIX), F.lit(2)), F.lit(SUFFIX), F.lit(1))
    suffix = F.split_part(F.split_part(head, F.lit(SUFFIX), F.lit(2)), F.lit(PREFIX), F.lit(1))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, middle, suffix))
