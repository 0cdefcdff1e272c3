"""Grouping of words that differ by one letter, and the likely spelling of each.

Two words are near if one inserted, deleted or replaced code point turns one into the other. Counting
letters finds such pairs: between near words, the squared distance of the letter counts is at most
two. The counts of a block of words form a matrix, and the product of two blocks gives all their
distances at once. Pairs at most two apart are then compared letter by letter.

Comparing every block with every other would grow with the square of the vocabulary. An edit changes
one place only, so words are first cut in thirds, and only those that agree outside one third meet in
a group: words of one length with each other, and with those one letter longer. Where a group is too
large for a task, its words are cut again inside the third in which they differ.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.workspace import Workspace

#: Pieces a word is cut into; an edit leaves all but one of them alone.
PIECES = 3

#: Words of a block, whose letter counts are multiplied with those of another.
BLOCK_WORDS = 512

#: Code points in the differing pieces of a group, beyond which its words are cut again.
GROUP_LETTERS = 200_000

#: Letters share this many counters; letters that share one can only bring words closer.
COUNTERS = 64

PAIRS = "word string, n long, near string, near_n long"

_WORD = r"[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def running_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` of every run of Latin letters in every text, with A-Z in lower case."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(_WORD), F.lit(0))).alias("word"))


def spelling_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Near words and the likely spelling of every distinct ``word``.

    ``words`` has a row for each occurrence; other columns are ignored, and null and empty words are
    left out, as are those with fewer than ``min_length`` code points or ``min_count`` occurrences. A
    word's form is its most frequent near word (the smallest in code-point order if several are), if
    that occurs at least ``ratio`` times as often. Returns ``word``, ``form``, ``root`` (the end of the
    chain of forms, or the word itself), ``n`` (occurrences), ``n_near`` (near words) and ``form_n``.
    """
    work = Workspace(words.sparkSession, "spelling")
    long_enough = F.char_length("word") >= max(min_length, 1)
    counted = work.write(words.where(long_enough).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "words")
    pairs = near_pairs(counted, work)
    both = pairs.unionAll(pairs.select("near", "near_n", "word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))  # most frequent first, then in code-point order
    nearest = both.groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best")) \
        .withColumn("best_n", -F.col("best.order")).withColumn("is_form", F.col("best_n") >= ratio * F.col("n"))
    nearest = work.write(nearest.select(
        "word", "n_near", F.when(F.col("is_form"), F.col("best.near")).alias("form"), F.when(F.col("is_form"), F.col("best_n")).alias("form_n")), "nearest")
    ends = chain_ends(nearest.where("form is not null").select("word", "form"), work)
    return (counted.join(nearest, "word", "left").join(ends, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))


def chain_ends(forms: DataFrame, work: Workspace) -> DataFrame:
    """``word`` and ``root``, the word that following ``form`` from word to word ends at.

    Each pass doubles how far a word sees, and forms grow in frequency, so there are few passes.
    """
    ends = work.write(forms.select("word", F.col("form").alias("root")), "ends")
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("end"))
        ends = work.write(ends.join(further, "root", "left").select("word", F.coalesce("end", "root").alias("root"), F.col("end").isNotNull().alias("moved")), "ends")
        if ends.where("moved").isEmpty():
            return ends.select("word", "root")


def near_pairs(counted: DataFrame, work: Workspace) -> DataFrame:
    """Every pair of near words once, with their ``n``; ``counted`` has distinct words."""
    length = F.char_length("word")
    # As the shorter word of a pair a word has its own length, as the longer one that of the other.
    roles = counted.select("word", "n", F.explode(F.array(F.lit(0), F.lit(1))).alias("longer")) \
        .select("*", (length - F.col("longer")).alias("length"), F.lit(0).alias("start"), (length - F.col("longer")).alias("stop"))
    found = None
    while True:
        cut = _cut(roles)
        sizes = cut.groupBy("key").agg(F.sum(F.col("stop") - F.col("start") + 1).alias("letters"), F.max(F.col("stop") - F.col("start")).alias("span"))
        large = work.write(sizes.where((F.col("letters") > GROUP_LETTERS) & (F.col("span") > 1)).select("key"), "large-groups")
        any_large = not large.isEmpty()
        pairs = _compare(cut.join(large, "key", "left_anti") if any_large else cut)
        pairs = work.write(pairs, "pairs")
        found = pairs if found is None else found.unionAll(pairs)
        if not any_large:
            return found
        roles = work.write(cut.join(large, "key", "left_semi").drop("key"), "large-words")


def _cut(roles: DataFrame) -> DataFrame:
    """Cut the span in which words may differ; ``key`` stands for all that lies outside a piece."""
    span = F.col("stop") - F.col("start")

    def bound(piece: Column) -> Column:
        return (F.col("start") + F.floor(span * piece / PIECES)).cast("int")

    pieces = roles.select("word", "n", "longer", "length", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(PIECES - 1)), lambda i: F.struct(bound(i).alias("start"), bound(i + 1).alias("stop")))).alias("piece")) \
        .select("word", "n", "longer", "length", "piece.*").where("stop > start")
    before = F.substring("word", F.lit(1), F.col("start"))
    after = F.substring("word", F.col("stop") + F.col("longer") + 1, F.col("length"))
    return pieces.withColumn("key", F.xxhash64("length", "start", "stop", before, after))


def _compare(cut: DataFrame) -> DataFrame:
    """Near pairs among the words of each ``key``."""
    grouped = cut.repartition("key").sortWithinPartitions("length", "key")
    differing = F.substring("word", F.col("start") + 1, F.col("stop") - F.col("start") + F.col("longer")).alias("piece")
    return grouped.select("key", "word", "n", F.col("longer") == 1, F.col("stop") == F.col("length"), differing).mapInArrow(_near_in_batches, PAIRS)


def _near_in_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the words of each group; a group may run over several batches."""
    held: list[pa.RecordBatch] = []  # rows of a group that the next batch may go on with
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([*held, batch]).combine_chunks()
            keys = rows.column(0).to_numpy()
            last = len(keys) - int(np.argmax(keys[::-1] != keys[-1])) if keys[0] != keys[-1] else 0
            yield from _near_in_groups(rows.slice(0, last))
            held = rows.slice(last).to_batches()
    if held:
        yield from _near_in_groups(pa.Table.from_batches(held))


def _near_in_groups(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Near pairs of whole groups, from the products of blocks of letter counts."""
    keys, longer, last = (rows.column(i).to_numpy() for i in (0, 3, 4))
    if len(keys) < 2:
        return
    starts_group = np.concatenate([[True], keys[1:] != keys[:-1]])
    edges = np.append(np.flatnonzero(starts_group), len(keys))
    group = np.cumsum(starts_group) - 1
    pieces = Pieces(rows.column(5).to_pylist())
    counts, squares = pieces.letter_counts()
    found = []
    shorter = np.flatnonzero(~longer)
    for at in range(0, len(shorter), BLOCK_WORDS):
        left = shorter[at:at + BLOCK_WORDS]
        for start in range(edges[group[left[0]]], edges[group[left[-1]] + 1], BLOCK_WORDS):
            right = slice(start, min(start + BLOCK_WORDS, edges[group[left[-1]] + 1]))
            distance = squares[left, None] + squares[None, right] - 2 * (counts[left] @ counts[right].T)
            i, j = np.nonzero(distance <= 2)
            i, j = left[i], j + start
            wanted = (group[i] == group[j]) & (longer[j] | (i < j))
            found.append(np.stack([i[wanted], j[wanted]]))
    if not found:
        return
    i, j = np.concatenate(found, axis=1)
    near = pieces.one_edit(i, j, longer, last)
    i, j = pa.array(i[near]), pa.array(j[near])
    words, n = rows.column(1), rows.column(2)
    yield from pa.table([words.take(i), n.take(i), words.take(j), n.take(j)], ["word", "n", "near", "near_n"]).to_batches()


class Pieces:
    """Code points of many short texts, laid end to end."""

    def __init__(self, texts: list[str]) -> None:
        self.letters = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32)
        self.lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        self.starts = np.cumsum(self.lengths) - self.lengths

    def letter_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """How often each text has each letter, and the squared length of these counts."""
        row = np.repeat(np.arange(len(self.lengths)), self.lengths)
        cells = row * COUNTERS + self.letters % COUNTERS
        exact = np.float32 if self.lengths.max() < 2000 else np.float64  # squares of the counts must fit
        counts = np.bincount(cells, minlength=len(self.lengths) * COUNTERS).reshape(-1, COUNTERS).astype(exact)
        return counts, (counts * counts).sum(axis=1)

    def one_edit(self, i: np.ndarray, j: np.ndarray, longer: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Which pairs of texts are one edit apart; ``j`` has one letter more where ``longer`` says so.

        A letter repeated at the end of a piece could as well be added in the next piece. Such a pair
        counts in the last piece where it fits, so that no pair is found twice.
        """
        near = np.zeros(len(i), dtype=bool)
        for width in np.unique(self.lengths[i]).tolist():
            same_width = np.flatnonzero(self.lengths[i] == width)
            rows = max(1, 2_000_000 // width)
            for at in range(0, len(same_width), rows):
                pairs = same_width[at:at + rows]
                a, b = i[pairs], j[pairs]
                place = np.arange(width)
                left = self.letters[self.starts[a][:, None] + place]
                right = self.starts[b][:, None] + place
                differs = left != self.letters[right]
                replaced = differs.sum(axis=1) == 1
                # Equal up to the added letter, and from there on when shifted by one.
                shifted = left != self.letters[np.minimum(right + 1, len(self.letters) - 1)]
                agree = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
                rest = np.where(shifted.any(axis=1), width - shifted[:, ::-1].argmax(axis=1), 0)
                added = (rest <= agree) & ((agree < width) | last[a])
                near[pairs] = np.where(longer[b], added, replaced)
        return near
