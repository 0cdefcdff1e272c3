"""Document fingerprints that can be subtracted: invertible Bloom lookup tables of passages.

A text is cut into short passages at places that its own words determine, so an edit changes only
the passages around it. Every passage digest is added to three cells of a small table. Subtracting
two tables leaves only the digests that differ, and peeling cells that hold a single digest
recovers them. The stored tables are compared first. If that gets stuck, they were too small for
the difference, and larger ones are built from the texts.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.byte_text import mix, prefix_hashes, span_hashes, utf8_slices, word_spans

#: Cells of the fingerprint that is stored, enough for about 30 differing passages.
CELLS = 48
HASHES = 3
#: A passage ends after one word in this many, and at the end of the text.
PASSAGE_WORDS = 8

SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, its edited version and the likeness to that and to the next text.

    The next text has the next smaller ``doc_id``; after the last comes the first. The edited text
    has its last third (rounded down, in code points) replaced by as many of the next text's first
    ones. Likeness is the share of common passages, 0 to 1; two empty texts are alike. Null texts
    are empty, null ids come last, and rows with equal ids are ordered by their text.
    """
    spark = docs.sparkSession
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), rank.alias("rank"))
    parts = 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(texts.select("rank").approxQuantile("rank", [k / parts for k in range(1, parts)], 0.2 / parts)), reverse=True)
    cuts = [int(cut) for cut in cuts]
    # Ranges in descending order: a text belongs to the range of the first cut that it reaches.
    place = F.size(F.filter(F.lit(cuts) if cuts else F.array().cast("array<long>"), lambda cut: cut > F.col("rank")))
    ranges = texts.select("rank").groupBy(place.alias("range")).agg(F.max("rank").alias("head")).orderBy("range").collect()
    following = [(after.head, before.range) for before, after in zip(ranges, ranges[1:] + ranges[:1])]
    if not following:
        return spark.createDataFrame([], SCHEMA)

    # The first text of each range also closes the range before it.
    closes = F.create_map(*[F.lit(x) for pair in following for x in pair])[F.col("rank")]
    places = F.array_compact(F.array(F.struct(place.alias("range"), F.lit(False).alias("guest")),
                                     F.when(closes.isNotNull(), F.struct(closes.alias("range"), F.lit(True).alias("guest")))))
    spread = texts.select("doc_id", "text", "rank", F.explode(places).alias("at")).select("doc_id", "text", "rank", "at.*")
    ordered = spread.repartition(parts, "range").sortWithinPartitions("range", "guest", F.desc("rank"), "text")
    return ordered.select("doc_id", "text", "range", "guest").mapInArrow(_compare, SCHEMA)


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text with the one after it; a batch's last text waits for the next batch."""
    waiting: list[tuple] = []
    for batch in batches:
        for first in range(0, batch.num_rows, 400):
            part = batch.slice(first, 400)
            rows = waiting + list(zip(*(part.column(k).to_pylist() for k in ("doc_id", "text", "range", "guest"))))
            waiting = rows[-1:]
            pairs = [(a[0], a[1], b[1]) for a, b in zip(rows, rows[1:]) if not a[3] and a[2] == b[2]]
            if pairs:
                yield _describe(pairs)


def _describe(pairs: list[tuple]) -> pa.RecordBatch:
    doc_ids, texts, after = map(list, zip(*pairs))
    edited = [text[:len(text) - len(text) // 3] + nxt[:len(text) // 3] for text, nxt in zip(texts, after)]
    own, changed, following = (passages(pa.array(t, pa.large_string())) for t in (texts, edited, after))
    tables, changed_tables, next_tables = map(stored_tables, (own, changed, following))
    columns = [pa.array(doc_ids, pa.int64()), pa.array(list(map(len, texts)), pa.int64()),
               pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited]),
               pa.array(fingerprints(tables)), pa.array(fingerprints(changed_tables)),
               pa.array(likeness(own, changed, tables.minus(changed_tables))), pa.array(likeness(own, following, tables.minus(next_tables)))]
    return pa.record_batch(columns, ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Passage digests of all texts, distinct within each, and where each text begins."""
    found, sizes = [np.zeros(0, np.uint64)], []
    for first, stop, data, bounds in utf8_slices(column):
        starts, ends, first_word = word_spans(data, bounds)
        sums = prefix_hashes(data)
        chosen = mix(span_hashes(sums, starts, ends)) % np.uint64(PASSAGE_WORDS) == 0
        stops = np.unique(np.concatenate([ends[chosen], bounds[1:][np.diff(bounds) > 0]]))
        begins = np.concatenate([[0], stops[:-1]]).astype(np.int64)
        row = np.searchsorted(bounds, stops, side="left") - 1
        digest = mix(span_hashes(sums, begins, stops) + (stops - begins).astype(np.uint64))
        # A repeated passage counts each time: its second occurrence has a digest of its own.
        order = np.lexsort((digest, row))
        digest, row = digest[order], row[order]
        fresh = np.r_[True, (digest[1:] != digest[:-1]) | (row[1:] != row[:-1])][:len(digest)]
        seen = np.arange(len(digest)) - np.maximum.accumulate(np.where(fresh, np.arange(len(digest)), 0))
        found.append(mix(digest + seen.astype(np.uint64)))
        sizes.append(np.bincount(row, minlength=stop - first))
    return np.concatenate(found), np.concatenate([[0], np.cumsum(np.concatenate([*sizes, np.zeros(0, np.int64)]))]).astype(np.int64)


class Tables:
    """One table of ``cells`` cells for each of ``count`` texts: how many digests, their sum and check."""

    def __init__(self, count: int, cells: int) -> None:
        self.third = -(-cells // HASHES)
        self.width = self.third * HASHES
        self.counts = np.zeros(count * self.width, np.int64)
        self.sums, self.checks = np.zeros((2, count * self.width), np.uint64)

    def add(self, rows: np.ndarray, digests: np.ndarray, signs: np.ndarray) -> None:
        factor = signs.astype(np.int64).view(np.uint64)
        for k in range(HASHES):
            slot = (mix(digests + np.uint64(k + 1)) % np.uint64(self.third)).astype(np.int64) + rows * self.width + k * self.third
            np.add.at(self.counts, slot, signs)
            np.add.at(self.sums, slot, digests * factor)
            np.add.at(self.checks, slot, mix(~digests) * factor)

    def minus(self, other: Tables) -> Tables:
        """What is left of each table without the digests of the other's."""
        left = Tables(0, self.width)
        left.counts, left.sums, left.checks = self.counts - other.counts, self.sums - other.sums, self.checks - other.checks
        return left

    def peel(self, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Digests only in the first and only in the second text, and which texts were solved."""
        only = np.zeros((2, count), np.int64)
        while True:
            single = np.flatnonzero(np.abs(self.counts) == 1)
            signs = self.counts[single]
            digests = self.sums[single] * signs.view(np.uint64)
            sound = mix(~digests) * signs.view(np.uint64) == self.checks[single]
            rows, digests, signs = single[sound] // self.width, digests[sound], signs[sound]
            if not len(rows):
                break
            _, pick = np.unique(digests ^ mix(rows.astype(np.uint64)), return_index=True)
            rows, digests, signs = rows[pick], digests[pick], signs[pick]
            self.add(rows, digests, -signs)
            only[0] += np.bincount(rows[signs > 0], minlength=count)
            only[1] += np.bincount(rows[signs < 0], minlength=count)
        left = (self.counts != 0) | (self.sums != 0)
        return only[0], only[1], ~left.reshape(count, self.width).any(axis=1)


def stored_tables(own: tuple[np.ndarray, np.ndarray]) -> Tables:
    """The table that each text's fingerprint holds."""
    digests, starts = own
    count = len(starts) - 1
    tables = Tables(count, CELLS)
    tables.add(np.repeat(np.arange(count), np.diff(starts)), digests, np.ones(len(digests), np.int64))
    return tables


def fingerprints(tables: Tables) -> list[str]:
    """The table of each text in base64: cell counts, sums and checks, all of which can be subtracted."""
    parts = [x.view(np.uint8).reshape(-1, tables.width * x.itemsize)
             for x in (tables.counts.astype("<u4"), tables.sums.astype("<u8"), tables.checks.astype("<u8"))]
    return [base64.b64encode(row.tobytes()).decode() for row in np.concatenate(parts, axis=1)]


def read_fingerprints(found: list[str]) -> Tables:
    """The tables that ``fingerprints`` wrote."""
    tables = Tables(len(found), CELLS)
    cells = np.frombuffer(b"".join(map(base64.b64decode, found)), np.uint8).reshape(len(found), tables.width * 20)
    counts, sums, checks = np.split(cells, [tables.width * 4, tables.width * 12], axis=1)
    tables.counts = np.ascontiguousarray(counts).view("<u4").ravel().astype(np.int64)
    tables.sums, tables.checks = (np.ascontiguousarray(x).view("<u8").ravel() for x in (sums, checks))
    return tables


def likeness(first: tuple[np.ndarray, np.ndarray], second: tuple[np.ndarray, np.ndarray],
             difference: Tables) -> np.ndarray:
    """Common passages as a share of all passages of each pair of texts.

    ``difference`` holds the first texts' stored tables less the second ones'. Only pairs that differ
    in more passages than these can tell get larger tables, built from the passages.
    """
    sizes = np.stack([np.diff(first[1]), np.diff(second[1])])
    result = np.ones(sizes.shape[1])
    open_, cells = np.arange(sizes.shape[1]), CELLS
    while True:
        gone, _, solved = difference.peel(len(open_))
        done = open_[solved]
        common = sizes[0, done] - gone[solved]
        together = sizes[:, done].sum(axis=0) - common
        result[done] = np.where(together, common / np.maximum(together, 1), 1)
        open_ = open_[~solved]
        if not len(open_):
            return result
        cells *= 4
        difference = Tables(len(open_), cells)
        for (digests, starts), sign in ((first, 1), (second, -1)):
            own = np.diff(starts)[open_]
            at = np.arange(own.sum()) + np.repeat(starts[open_] - np.cumsum(own) + own, own)
            difference.add(np.repeat(np.arange(len(open_)), own), digests[at], np.full(len(at), sign, np.int64))
