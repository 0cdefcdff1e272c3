"""Removal of byte passages that occur more than once in a corpus.

A passage is repeated when a window of ``window`` bytes also starts somewhere else. All suffixes of
all texts are ordered by their first ``window`` bytes only, most significant digit first, and a
suffix leaves the sort as soon as its group holds no other:

1. The first digit is an anchor: the half-window at the position, within the window, whose hash
   is smallest. Equal windows have equal anchors at equal places. Suffixes that share one anchor
   occurrence are neighbours and travel as one run, which makes the first pass small.
2. The second digit is the whole text covered by a run. Equal runs are repeated throughout.
3. Runs with a known anchor but differing text are ordered by the next quarter-window before and
   after the anchor, one of which every window holds, and what is left of them suffix by suffix on
   the whole window.

The groups that remain are exactly the repeated windows. Digits are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.byte_text import BYTE_VALUES, mix, prefix_hashes, span_hashes, utf8_slices
from emporium.llm.workspace import Workspace, add_up, packed

#: Bits of each filter that keeps unique anchors out of the second pass (8 MB).
FILTER_BITS = 26


def remove_repeats(docs: DataFrame, window: int = 200, carry: Sequence[str] = (), as_text: bool = False) -> DataFrame:
    """Cut every byte out of ``text`` that a repeated window of ``window`` bytes covers.

    Repeats count wherever they start, the same text included, and are judged on the input.
    Returns for each row ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept`` (the remaining bytes), then the columns in ``carry``. A cut may fall inside a
    multi-byte character; ``as_text`` drops what is left of it and returns a string. Null texts
    are empty. Repeated rows are repeats of each other; a null ``doc_id`` is kept as it is.
    """
    work = Workspace(docs.sparkSession, "repeats")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                        F.struct(*carry, F.lit(0)).alias("others"))
    texts = texts.withColumn("text_id", F.xxhash64("text"))
    shared, mixed = _repeated_anchors(texts, window, work)

    broadcast = docs.sparkSession.sparkContext.broadcast((shared, mixed))
    runs = work.write(texts.where(F.octet_length("text") >= window).select("text_id", "text").mapInArrow(
        _known_runs(window, broadcast), "text_id long, start int, stop int, place int, anchor long, body long, sample binary"), "runs")
    bodies = runs.groupBy("anchor", "body").agg(F.count("*").alias("times"), F.min("place").alias("place"), F.max("sample").alias("sample"))
    bodies = work.write(bodies, "bodies")
    whole = bodies.where("times > 1").select("anchor", "body", F.lit(0).alias("from"), F.lit(None).cast("int").alias("upto"))
    whole = work.write(whole, "whole")

    differing = bodies.where("sample is not null")
    sides = differing.select("anchor", "body", "place", "sample").mapInArrow(_sides(window), "anchor long, body long")
    sides = sides.groupBy("anchor").agg(F.min("body").alias("low"), F.max("body").alias("high")).where("low != high")
    known_sides = docs.sparkSession.sparkContext.broadcast(_filters(sides.select("anchor", F.lit(False).alias("differ")))[0])
    windows = work.write(differing.mapInArrow(
        _windows(window, known_sides), "anchor long, body long, times long, at int, digit long"), "windows")
    work.drop("bodies")
    repeated = windows.groupBy("anchor", "digit").agg(F.sum("times").alias("total")).where("total > 1")
    single = (windows.where("times = 1").join(repeated, ["anchor", "digit"])
              .select("anchor", "body", F.col("at").alias("from"), (F.col("at") + window).alias("upto")))
    # Stored, so that the shuffles of all windows are gone before the runs are shuffled.
    single = work.write(single, "single")
    work.drop("windows")

    covered = (runs.select("text_id", "start", "stop", "anchor", "body").join(whole.unionAll(single), ["anchor", "body"])
               .select("text_id", (F.col("start") + F.col("from")).alias("a"),
                       F.coalesce(F.col("start") + F.col("upto"), "stop").alias("b")).distinct())
    cuts = work.write(covered.groupBy("text_id").agg(F.collect_list(F.struct("a", "b")).alias("cuts")), "cuts")
    work.drop("runs", "whole", "single")
    others = texts.schema["others"].dataType.simpleString()
    schema = f"doc_id long, n_bytes long, n_removed long, n_spans long, kept {'string' if as_text else 'binary'}, others {others}"
    cleaned = texts.join(cuts, "text_id", "left").select("doc_id", "text", "cuts", "others").mapInArrow(_cut(as_text), schema)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept", *(F.col(f"others.{name}") for name in carry))


def _repeated_anchors(texts: DataFrame, window: int, work: Workspace) -> tuple[np.ndarray, np.ndarray]:
    """Filters for anchors that occur more than once, and for those in differing surroundings."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, _, _, anchors, bodies, _, _ in suffix_runs(batch.column("text"), window):
                yield pa.record_batch([pa.array(anchors), pa.array(bodies)], ["anchor", "body"])

    anchors = texts.where(F.octet_length("text") >= window).select("text").mapInArrow(run, "anchor long, body long")
    shared = (anchors.groupBy("anchor").agg(F.count("*").alias("times"), F.min("body").alias("low"), F.max("body").alias("high"))
              .where("times > 1").select("anchor", (F.col("low") != F.col("high")).alias("differ")))
    filters = _filters(work.write(shared, "anchors"))
    work.drop("anchors")
    return filters


def _filters(anchors: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps of fixed size: all values of ``anchor``, and those with ``differ``."""

    def bits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = np.zeros((2, 1 << FILTER_BITS), dtype=bool)
        for batch in batches:
            slots = _slots(np.asarray(batch.column("anchor")))
            filters[0, slots] = True
            filters[1, slots[batch.column("differ").to_numpy(zero_copy_only=False)]] = True
        yield pa.record_batch([pa.array([packed(np.packbits(filters, axis=1, bitorder="little"))], pa.binary())], ["part"])

    filters = add_up(anchors.coalesce(64).mapInArrow(bits, "part binary"), 1 << (FILTER_BITS - 2), np.uint8, np.bitwise_or, 8)
    return filters[:len(filters) // 2], filters[len(filters) // 2:]


def _slots(anchors: np.ndarray) -> np.ndarray:
    return (mix(anchors.view(np.uint64)) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _has(filter_bytes: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (filter_bytes[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def suffix_runs(column: pa.Array, window: int) -> Iterator[tuple]:
    """Runs of neighbouring window starts that share one anchor occurrence.

    Yields arrays per slice: row, first start and end of the last window (both within the row's
    text), place of the anchor after the start, anchor digit, body digit, then the slice's bytes and each run's place in them.
    """
    half = window // 2
    width = window - half + 1
    for first, _, data, bounds in utf8_slices(column):
        if len(data) < window:
            continue
        sums = prefix_hashes(data)
        places = np.arange(len(data) - half + 1)
        digits = mix(span_hashes(sums, places, places + half))
        chosen = _leftmost_minimum(digits, width)
        # Windows must end within the text they start in.
        row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(chosen)]
        inside = places[:len(chosen)] + window <= bounds[row + 1]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1] | (chosen[1:] != chosen[:-1])
        closes = inside.copy()
        closes[:-1] &= ~inside[1:] | (chosen[1:] != chosen[:-1])
        a, b = np.flatnonzero(opens), np.flatnonzero(closes) + window
        anchor = chosen[a]
        body = mix(span_hashes(sums, a, b) + BYTE_VALUES[0] * (anchor - a).astype(np.uint64) + (b - a).astype(np.uint64))
        offset = bounds[row[a]]
        yield (row[a] + first, a - offset, b - offset, anchor - a, digits[anchor].view(np.int64), body.view(np.int64), data, a)


def _leftmost_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest value in every stretch of ``width`` values; the first one on ties."""
    keys = (values >> np.uint64(28) << np.uint64(28)) | np.arange(len(values), dtype=np.uint64)
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:len(keys)] = keys
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(keys) - width + 1
    return (np.minimum(after[:count], before[width - 1:width - 1 + count]) & np.uint64((1 << 28) - 1)).astype(np.int64)


def _known_runs(window: int, broadcast):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, mixed = broadcast.value
        sampled: set[int] = set()
        for batch in batches:
            ids = batch.column("text_id").to_numpy()
            for rows, starts, stops, within, anchors, bodies, data, places in suffix_runs(batch.column("text"), window):
                slots = _slots(anchors)
                known = np.flatnonzero(_has(shared, slots))
                samples: list[bytes | None] = [None] * len(known)
                for k in np.flatnonzero(_has(mixed, slots[known])):
                    at = known[k]
                    body = int(bodies[at])
                    if body not in sampled:
                        sampled.add(body)
                        samples[k] = data[places[at]:places[at] + stops[at] - starts[at]].tobytes()
                if len(sampled) > 500_000:
                    sampled.clear()
                yield pa.record_batch(
                    [pa.array(ids[rows[known]]), pa.array(starts[known].astype(np.int32)), pa.array(stops[known].astype(np.int32)),
                     pa.array(within[known].astype(np.int32)), pa.array(anchors[known]), pa.array(bodies[known]), pa.array(samples, pa.binary())],
                    ["text_id", "start", "stop", "place", "anchor", "body", "sample"])

    return run


def _samples(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all samples end to end, and where each begins (one more at the end)."""
    sample = part.column("sample").cast(pa.large_binary())
    offsets = np.frombuffer(sample.buffers()[1], dtype=np.int64)[sample.offset:sample.offset + len(sample) + 1]
    return np.frombuffer(sample.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _side_keys(part: pa.RecordBatch, sums: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Digits of the quarter-window before each sample's anchor and after it; 0 where there is none."""
    quarter, half = (window - window // 2) // 2, window // 2
    at = offsets[:-1] + part.column("place").to_numpy()
    anchors = part.column("anchor").to_numpy().view(np.uint64)
    keys = np.zeros((2, len(at)), dtype=np.uint64)
    for side, (begin, end) in enumerate(((at - quarter, at), (at + half, at + half + quarter))):
        there = (begin >= offsets[:-1]) & (end <= offsets[1:])
        keys[side, there] = mix(anchors[there] + span_hashes(sums, begin[there], end[there]) + np.uint64(side))
    return keys.view(np.int64)


def _sides(window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 2000):
                part = batch.slice(first, 2000)
                data, offsets = _samples(part)
                for keys in _side_keys(part, prefix_hashes(data), offsets, window):
                    there = pa.array(keys != 0)
                    yield pa.record_batch([pa.array(keys).filter(there), part.column("body").filter(there)], ["anchor", "body"])

    return run


def _windows(window: int, known_sides):
    """Whole-window digit of every suffix in a run's text that still has company."""
    quarter = (window - window // 2) // 2

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 2000):
                part = batch.slice(first, 2000)
                data, offsets = _samples(part)
                sums = prefix_hashes(data)
                before, after = (_has(known_sides.value, _slots(keys)) & (keys != 0) for keys in _side_keys(part, sums, offsets, window))
                counts = np.diff(offsets) - window + 1
                row = np.repeat(np.arange(len(counts)), counts)
                at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                wide = part.column("place").to_numpy()[row] - at >= quarter
                keep = np.where(wide, before[row], after[row])
                row, at = row[keep], at[keep]
                begin = offsets[row] + at
                digit = mix(span_hashes(sums, begin, begin + window)).view(np.int64)
                columns = [part.column(name).to_numpy()[row] for name in ("anchor", "body", "times")]
                yield pa.record_batch([*map(pa.array, columns), pa.array(at.astype(np.int32)), pa.array(digit)],
                                      ["anchor", "body", "times", "at", "digit"])

    return run


def _cut(as_text: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for text, cuts in zip(batch.column("text"), batch.column("cuts")):
                data = memoryview(text.as_buffer())
                pieces, end, gone, runs = [], 0, 0, 0
                if cuts.is_valid:
                    a, b = (cuts.values.field(k).to_numpy() for k in (0, 1))
                    order = np.argsort(a, kind="stable")
                    a, b = a[order], np.maximum.accumulate(b[order])
                    fresh = np.flatnonzero(np.r_[True, a[1:] > b[:-1]])
                    for start, stop in zip(a[fresh].tolist(), b[np.r_[fresh[1:] - 1, len(b) - 1]].tolist()):
                        pieces.append(data[end:start])
                        end, gone, runs = stop, gone + stop - start, runs + 1
                pieces.append(data[end:])
                sizes.append(len(data))
                removed.append(gone)
                spans.append(runs)
                rest = b"".join(pieces)
                kept.append(rest.decode("utf-8", "ignore") if as_text else rest)
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                                   pa.array(spans, pa.int64()), pa.array(kept, pa.string() if as_text else pa.binary()),
                                   batch.column("others")],
                                  ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "others"])

    return run
