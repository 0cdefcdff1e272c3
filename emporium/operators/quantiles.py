"""Quantile cuts and bucket scoring.

``exact_cuts`` computes exact percentiles with linear interpolation between neighbouring values
(position ``(n - 1) * p`` in sorted order) without gathering the values in one place:

1. equal values are collapsed with a partial aggregate into (value, count);
2. if at most ``limit`` distinct values remain, those pairs (bounded by ``limit``) are brought to
   the driver and the order statistics are read off directly;
3. otherwise the distinct values are cut into ``buckets`` range buckets at approximate quantiles,
   a histogram of bucket counts is aggregated on the cluster, and only the buckets holding the
   wanted ranks are narrowed further, recursively, until they hold at most ``limit`` values.

No task and no driver call ever handles more than ``limit`` distinct values, whatever the size
or skew of the data. ``approx_cuts`` is the one-pass sketch (``percentile_approx``) for cases
where a rank error is acceptable. A bucket score is then ``1 + number of cuts strictly below``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most (value, count) pairs ever brought to the driver at once, and range buckets per split.
_LIMIT = 50_000
_BUCKETS = 1024


def _interpolate(h: float, lo_val: float, hi_val: float) -> float:
    return lo_val + (h - math.floor(h)) * (hi_val - lo_val)


def _read_off(pairs: list[tuple[float, int]], ranks: list[int]) -> dict[int, float]:
    pairs = sorted(pairs)
    out, seen, i = {}, 0, 0
    for rank in sorted(set(ranks)):
        while seen + pairs[i][1] <= rank:
            seen += pairs[i][1]
            i += 1
        out[rank] = pairs[i][0]
    return out


def _histogram(counts: DataFrame, bounds: list[float]) -> tuple[DataFrame, list[tuple[int, int, int]]]:
    edges = F.array(*[F.lit(float(b)) for b in bounds])
    bucketed = counts.withColumn("b", F.size(F.filter(edges, lambda e: e < F.col("v"))))
    hist = bucketed.groupBy("b").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("d")).collect()
    return bucketed, sorted((r["b"], int(r["rows"]), int(r["d"])) for r in hist)


def _order_statistics(counts: DataFrame, ranks: list[int], limit: int, buckets: int,
                      distinct: int) -> dict[int, float]:
    """Values at 0-based sorted positions ``ranks`` of a (v, n) frame of ``distinct`` values and counts."""
    if distinct <= limit:
        return _read_off([(r["v"], int(r["n"])) for r in counts.collect()], ranks)
    probs = [j / buckets for j in range(1, buckets)]
    row = counts.agg(F.percentile_approx("v", probs, 10 * buckets).alias("c")).first()
    bucketed, hist = _histogram(counts, sorted(set(row["c"])))
    if any(d == distinct for _, _, d in hist):
        # The sketch did not split these values; bisect their range, which always does.
        mm = counts.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
        bucketed, hist = _histogram(counts, [(mm["lo"] + mm["hi"]) / 2.0])
    out: dict[int, float] = {}
    start = 0
    for b, rows, d in hist:
        local = [r - start for r in ranks if start <= r < start + rows]
        if local:
            inner = bucketed.where(F.col("b") == b).select("v", "n")
            for rank, value in _order_statistics(inner, local, limit, buckets, d).items():
                out[start + rank] = value
        start += rows
    return out


def exact_cuts(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
               limit: int = _LIMIT, buckets: int = _BUCKETS) -> dict[str, list[float]]:
    """Exact interpolated percentiles of each column at ``probs``; empty lists for empty input.

    All columns are collapsed to (measure, value, count) in one pass over ``df``.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("m"), F.col(c).cast("double").alias("v")) for c in cols]))
    counts = df.select(pairs.alias("p")).select("p.m", "p.v").where(F.col("v").isNotNull()) \
        .groupBy("m", "v").agg(F.count(F.lit(1)).alias("n")).persist()
    try:
        sizes = {r["m"]: (int(r["t"]), int(r["d"])) for r in
                 counts.groupBy("m").agg(F.sum("n").alias("t"), F.count(F.lit(1)).alias("d")).collect()}
        out: dict[str, list[float]] = {}
        for c in cols:
            total, distinct = sizes.get(c, (0, 0))
            if total == 0:
                out[c] = []
                continue
            positions = [(total - 1) * p for p in probs]
            ranks = sorted({int(math.floor(h)) for h in positions}
                           | {min(int(math.ceil(h)), total - 1) for h in positions})
            one = counts.where(F.col("m") == c).select("v", "n")
            stats = _order_statistics(one, ranks, limit, max(2, min(buckets, limit)), distinct)
            out[c] = [_interpolate(h, stats[int(math.floor(h))], stats[min(int(math.ceil(h)), total - 1)])
                      for h in positions]
        return out
    finally:
        counts.unpersist()


def approx_cuts(df: DataFrame, cols: Sequence[str], probs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles as rows (measure, quantile, cut); rank error at most 1/accuracy."""
    agg = df.agg(*[F.percentile_approx(F.col(c).cast("double"), list(probs), accuracy).alias(c) for c in cols])
    stacked = agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(c).alias("cuts")) for c in cols
    ])).alias("s"))
    return stacked.select(
        "s.measure",
        F.posexplode("s.cuts").alias("i", "cut"),
    ).select(
        "measure",
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("quantile"),
        F.col("cut").cast("double").alias("cut"),
    )


def count_below(value: Column, cuts: Sequence[float]) -> Column:
    """Number of cuts strictly below ``value`` (compared as doubles)."""
    v = value.cast("double")
    terms = [F.when(F.lit(float(c)) < v, 1).otherwise(0) for c in cuts]
    if not terms:
        return F.lit(0)
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total
