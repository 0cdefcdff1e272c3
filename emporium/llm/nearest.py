"""Nearest vectors by inner product, found along shifted space-filling curves and made complete.

Vectors are projected to a few dimensions and ordered along several Hilbert curves, each shifted
against the others, so that neighbours parted by one curve's cells meet on another. Every query is
compared with the windows of keys around it, and the windows' results are merged. In spaces of
many even dimensions the windows miss part of the answer. Their worst kept score is a lower bound
though: all vectors are then checked in blocks against it, and only those that reach it are ranked.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.workspace import Workspace

DIMENSIONS = 8
BITS = 6
WINDOW = 512
BLOCK = 4096
#: Scores this close count as possible ties until they are computed anew.
CLOSE = 1e-9
PAIRS = "query_id long, vec_id long, score double"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """One vector per ``vec_id``: the smallest, without null, zero and non-finite ones."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    return usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding"))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, curves: int = 4) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, its own excepted.

    ``vectors`` has ``vec_id`` and ``embedding`` (an array of numbers, all of one length);
    ``is_query`` picks the queries by ``vec_id``. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score`` in double precision; ties go to the smaller ``vec_id``. Null, zero and
    non-finite vectors take no part. An id that occurs more than once counts once.
    """
    work = Workspace(vectors.sparkSession, "nearest")
    stored = work.write(usable_vectors(vectors).withColumn("is_query", is_query), "vectors")
    near = _ranked(window_neighbours(stored, k, curves).distinct(), k)
    bounds = near.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("bound"))
    queries = work.write(stored.where("is_query").join(bounds, F.col("vec_id") == F.col("query_id"), "left")
                         .select("vec_id", "embedding", "bound"), "queries")

    across = -(-queries.count() // BLOCK) or 1
    down = -(-stored.count() // BLOCK) or 1
    left = queries.select("*", _block(across).alias("i")).select("*", _each(down).alias("j"))
    right = stored.select("vec_id", "embedding", _block(down).alias("j")).select("*", _each(across).alias("i"))
    found = left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInArrow(_compare_blocks(k), PAIRS)
    return _ranked(found, k)


def _block(count: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")


def _each(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _ranked(pairs: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def window_neighbours(vectors: DataFrame, k: int, curves: int) -> DataFrame:
    """Best ``k`` of every window that a query lies in, on each of the curves."""
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = _matrix(batch.column("embedding"))
                for curve in range(curves):
                    yield pa.record_batch([pa.array(np.full(len(values), curve, np.int32)), pa.array(curve_keys(values, curve)),
                                           *batch.columns], ["curve", "key", *batch.schema.names])

    placed = vectors.mapInArrow(place, "curve int, key long, vec_id long, embedding array<float>, is_query boolean")
    ordered = placed.repartitionByRange(parts, "curve", "key").sortWithinPartitions("curve", "key")
    return ordered.mapInArrow(_search_windows(k), PAIRS)


def curve_keys(values: np.ndarray, curve: int) -> np.ndarray:
    """Place of each vector on one of the shifted Hilbert curves."""
    draw = np.random.default_rng(curve)
    axes = np.linalg.qr(draw.standard_normal((values.shape[1], min(DIMENSIONS, values.shape[1]))))[0]
    flat = values @ axes
    flat /= np.maximum(np.linalg.norm(values, axis=1, keepdims=True), 1e-300)
    cells = (flat * np.sqrt(values.shape[1]) / 6 + 0.5 + draw.uniform(-0.1, 0.1, flat.shape[1])) * (1 << BITS)
    return hilbert(np.clip(cells, 0, (1 << BITS) - 1).astype(np.int64))


def hilbert(cells: np.ndarray) -> np.ndarray:
    """Position along the Hilbert curve of grid cells, one row per cell."""
    x = cells.T.copy()
    q = 1 << (BITS - 1)
    while q > 1:  # undo the turns and reflections of each level
        low = q - 1
        for i in range(len(x)):
            turned = (x[i] & q) != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = 1 << (BITS - 1)
    while q > 1:
        flip ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(BITS - 1, -1, -1):
        for row in x:
            key = key << 1 | (row >> bit & 1)
    return key


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def best_of(queries: np.ndarray, query_ids: np.ndarray, values: np.ndarray, ids: np.ndarray, k: int,
            bounds: np.ndarray | None = None) -> pa.RecordBatch:
    """At most ``k`` best vectors for each query that also reach its bound, with exact scores."""
    found = []
    for first in range(0, len(queries), 256):
        part = slice(first, first + 256)
        scores = queries[part] @ values.T
        scores[query_ids[part, None] == ids] = -np.inf
        least = np.full(len(scores), -1e300) if bounds is None else bounds[part]
        if len(ids) > k:
            least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
        q, v = np.nonzero((scores >= least[:, None] - CLOSE) & (scores > -np.inf))
        # Matrix products may round equal vectors differently; these sums don't.
        exact = (queries[first + q] * values[v]).sum(axis=1)
        order = np.lexsort((ids[v], -exact, q))
        q, v, exact = q[order], v[order], exact[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        keep = place < k
        found.append((query_ids[first + q[keep]], ids[v[keep]], exact[keep]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
    return pa.record_batch(list(map(pa.array, columns)), ["query_id", "vec_id", "score"])


def _search_windows(k: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            for first in range(0, batch.num_rows, WINDOW):
                part = batch.slice(first, WINDOW)
                here = _matrix(part.column("embedding")), part.column("vec_id").to_numpy(), part.column("is_query").to_numpy(zero_copy_only=False)
                values, ids, asked = here if before is None else tuple(map(np.concatenate, zip(before, here)))
                yield best_of(values[asked], ids[asked], values, ids, k)
                before = here

    return run


def _compare_blocks(k: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not len(queries) or not len(vectors):
            return pa.Table.from_batches([best_of(np.zeros((0, 1)), np.zeros(0, np.int64), np.zeros((0, 1)), np.zeros(0, np.int64), k)])
        bounds = np.nan_to_num(queries.column("bound").to_numpy().astype(float), nan=-1e300)
        return pa.Table.from_batches([best_of(
            _matrix(queries.column("embedding")), queries.column("vec_id").to_numpy(),
            _matrix(vectors.column("embedding")), vectors.column("vec_id").to_numpy(), k, bounds)])

    return run
