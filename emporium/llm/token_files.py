"""Compressed token files: canonical Huffman codes in blocks that can be read alone.

``write_token_files`` stores the ids of all texts, in ascending order of ``doc_id``, as a Parquet
table of blocks plus one row with the code. A block holds whole documents. Each document starts
at a whole 32-bit word and notes the bit offset of every ``MARK``-th token, so a reader can start
in the middle and decodes many places at once with one table look-up per token.

* ``blocks``: ``part`` and ``before`` (tokens of the part in front of the block) order the blocks;
  ``doc_ids``, ``tokens`` and ``words`` (32-bit words) list its documents; ``marks`` has the
  offsets (32-bit, relative to the document), ``bits`` the code words, highest bit first.
* ``code``: the code length of every id (one byte each; 0 for ids that never occur).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.token_ids import SharedEncoder, TokenEncoder
from emporium.llm.workspace import Workspace, add_up, packed

#: Longest code in bits; the decoding table has two to this power entries.
LONGEST = 18
MARK = 128
BLOCK_TOKENS = 1 << 17
END = 0
#: Portions of texts that are encoded at once, so that a word they share is looked up once.
ENCODED_TOGETHER = 4


def write_token_files(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Tokenize ``text`` of every row, append the end id 0 and store the ids below ``path``.

    ``tokenizer`` is a ``tokenizers`` file with fewer than 65,536 ids that every executor can
    read. Null texts are empty: they have the end id alone. Rows with equal ``doc_id`` follow one
    another in the order of their ids; a null ``doc_id`` comes first. ``path`` must not exist.
    """
    work = Workspace(docs.sparkSession, "tokens")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ids = work.write(texts.mapInArrow(_tokenize(docs.sparkSession.sparkContext.broadcast(SharedEncoder(tokenizer))), "doc_id long, ids binary, part binary"), "ids")
    counts = add_up(ids.where("part is not null").select("part"), 1 << 16, np.int64)
    lengths = code_lengths(counts, LONGEST)

    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(lengths)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Ranges are found by reading the rows once more, so the ids are coded after that.
    ordered = ids.where("part is null").select("doc_id", "ids").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "ids")
    blocks = ordered.mapInArrow(_blocks(shared), "part int, before long, doc_ids array<long>, tokens array<long>, "
                                         "words array<long>, marks binary, bits binary")
    blocks.write.parquet(f"{path}/blocks")
    spark.createDataFrame([(bytearray(lengths.tobytes()),)], "lengths binary").coalesce(1).write.parquet(f"{path}/code")
    work.drop("ids")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (32-bit, little-endian)."""
    lengths = np.frombuffer(spark.read.parquet(f"{path}/code").first().lengths, dtype=np.uint8)
    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = {r.part: r.size for r in blocks.groupBy("part").agg(
        F.sum(F.aggregate("tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size")).collect()}
    starts, total = {}, 0
    for part in sorted(sizes):
        starts[part] = total
        total += sizes[part]
    shared = spark.sparkContext.broadcast((lengths, starts))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, starts = shared.value
        table = decoding_table(lengths)
        for batch in batches:
            for row in range(batch.num_rows):
                part, before, doc_ids, tokens, words, marks, bits = (c[row] for c in batch.columns)
                tokens, words = tokens.values.to_numpy(), words.values.to_numpy()
                ids = decode(table, np.frombuffer(bits.as_buffer(), ">u4"), np.frombuffer(marks.as_buffer(), "<u4"), tokens, words)
                ends = np.concatenate([[0], np.cumsum(tokens)])
                first = starts[part.as_py()] + before.as_py()
                yield pa.record_batch(
                    [doc_ids.values, pa.array(first + ends[:-1]),
                     pa.array([ids[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())], ["doc_id", "start", "ids"])

    return blocks.select("part", "before", "doc_ids", "tokens", "words", "marks", "bits").mapInArrow(
        run, "doc_id long, start long, ids binary")


def code_lengths(counts: np.ndarray, longest: int) -> np.ndarray:
    """Lengths of the best prefix code with no code longer than ``longest`` bits (package-merge)."""
    used = np.flatnonzero(counts)
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    levels, merged = [], np.zeros(0)
    for _ in range(longest):
        pairs = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        order = np.argsort(both, kind="stable")
        levels.append(order < len(weights))
        merged = both[order]
    take = 2 * len(used) - 2
    for single in reversed(levels):
        count = int(single[:take].sum())
        lengths[used[:count]] += 1
        take = 2 * (take - count)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Code words by length, then id, each one more than the last."""
    used = np.flatnonzero(lengths)
    used = used[np.argsort(lengths[used], kind="stable")]
    codes = np.zeros(len(lengths), dtype=np.uint64)
    room = np.uint64(1) << (np.uint64(LONGEST) - lengths[used].astype(np.uint64))
    codes[used] = (np.cumsum(room) - room) >> (np.uint64(LONGEST) - lengths[used].astype(np.uint64))
    return codes


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Id and code length for every value of the next ``LONGEST`` bits."""
    used = np.flatnonzero(lengths)
    used = used[np.argsort(lengths[used], kind="stable")]
    room = 1 << (LONGEST - lengths[used].astype(np.int64))
    ids = np.zeros(1 << LONGEST, dtype=np.uint32)
    ids[:room.sum()] = np.repeat(used, room)
    return ids, lengths[ids].astype(np.int64)


def encode(codes: np.ndarray, lengths: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of all documents, the first word of each (one more at the end), and token offsets."""
    size = lengths[ids].astype(np.int64)
    reached = np.concatenate([[0], np.cumsum(size)])
    words = -(-np.diff(reached[starts]) // 32)
    first_word = np.concatenate([[0], np.cumsum(words)])
    offset = reached[:-1] - np.repeat(reached[starts[:-1]], np.diff(starts))
    at = offset + np.repeat(32 * first_word[:-1], np.diff(starts))
    shifted = codes[ids] << (64 - size - (at & 31)).astype(np.uint64)
    out = np.zeros(first_word[-1] + 1, dtype=np.uint64)
    word = at >> 5
    heads = np.flatnonzero(np.diff(word, prepend=-1))
    if len(heads):
        out[word[heads]] += np.add.reduceat(shifted >> np.uint64(32), heads)
        out[word[heads] + 1] += np.add.reduceat(shifted & np.uint64(0xFFFFFFFF), heads)
    return out[:-1].astype(">u4"), first_word, offset


def decode(table: tuple[np.ndarray, np.ndarray], words: np.ndarray, marks: np.ndarray, tokens: np.ndarray,
           sizes: np.ndarray) -> np.ndarray:
    """Ids of a block's documents; every mark is decoded from at the same time."""
    ids, lengths = table
    lanes = -(-tokens // MARK)
    first_lane = np.cumsum(lanes) - lanes
    within = np.arange(lanes.sum()) - np.repeat(first_lane, lanes)
    place = marks.astype(np.int64) + np.repeat(32 * (np.cumsum(sizes) - sizes), lanes)
    target = np.repeat(np.cumsum(tokens) - tokens, lanes) + within * MARK
    left = np.minimum(np.repeat(tokens, lanes) - within * MARK, MARK)
    wide = np.concatenate([words, [0, 0]]).astype(np.uint64)
    wide = wide[:-1] << np.uint64(32) | wide[1:]
    out = np.zeros(int(tokens.sum()), dtype="<u4")
    order = np.argsort(-left, kind="stable")
    place, target, left = place[order], target[order], left[order]
    mask = np.uint64((1 << LONGEST) - 1)
    for step in range(MARK):
        live = int(np.searchsorted(-left, -step, side="left"))
        if not live:
            break
        place, target = place[:live], target[:live]
        found = (wide[place >> 5] >> (64 - LONGEST - (place & 31)).astype(np.uint64) & mask).astype(np.int64)
        out[target + step] = ids[found]
        place = place + lengths[found]
    return out


def _tokenize(shared):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << 16, dtype=np.int64)
        for ids, starts, doc_ids in token_batches(batches, shared.value.encoder):
            counts += np.bincount(ids, minlength=1 << 16)
            short = ids.astype("<u2")
            yield pa.record_batch([doc_ids, pa.array([short[a:b].tobytes() for a, b in zip(starts, starts[1:])], pa.binary()),
                                   pa.nulls(len(doc_ids), pa.binary())], ["doc_id", "ids", "part"])
        yield pa.record_batch([pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([packed(counts)], pa.binary())],
                              ["doc_id", "ids", "part"])

    return run


def token_batches(batches: Iterable[pa.RecordBatch], encoder: TokenEncoder, rows: int = 500) -> Iterator[tuple]:
    """Ids with the end id after each text, where each text begins, and the texts' ``doc_id``, for ``rows`` texts at a time."""
    for batch in batches:
        for first in range(0, batch.num_rows, ENCODED_TOGETHER * rows):
            some = batch.slice(first, ENCODED_TOGETHER * rows)
            ids, starts = encoder.encode(some.column("text"))
            for row in range(0, some.num_rows, rows):
                own = starts[row:row + rows + 1]
                ended = np.insert(ids[own[0]:own[-1]], own[1:] - own[0], END)
                yield ended, own - own[0] + np.arange(len(own)), some.column("doc_id").slice(row, rows)


def _blocks(shared):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = shared.value
        codes = canonical_codes(lengths)
        number, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            tokens = pc.binary_length(batch.column("ids")).to_numpy().astype(np.int64) // 2
            reached = np.cumsum(tokens)
            first = 0
            while first < batch.num_rows:
                gone = reached[first - 1] if first else 0
                stop = max(first + 1, int(np.searchsorted(reached, gone + BLOCK_TOKENS, side="right")))
                own = batch.slice(first, stop - first)
                ids = np.frombuffer(b"".join(own.column("ids").to_pylist()), "<u2")
                starts = np.concatenate([[0], np.cumsum(tokens[first:stop])])
                bits, first_word, offset = encode(codes, lengths, ids, starts)
                marks = np.concatenate([offset[a:b:MARK] for a, b in zip(starts, starts[1:])]).astype("<u4")
                lists = [pa.array([x], pa.list_(pa.int64()))
                         for x in (own.column("doc_id").to_pylist(), tokens[first:stop], np.diff(first_word))]
                yield pa.record_batch([pa.array([number], pa.int32()), pa.array([before], pa.int64()), *lists,
                                       pa.array([marks.tobytes()], pa.binary()), pa.array([bits.tobytes()], pa.binary())],
                                      ["part", "before", "doc_ids", "tokens", "words", "marks", "bits"])
                before += len(ids)
                first = stop

    return run
