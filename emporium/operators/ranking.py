"""Ranking, top-k and best-per-group operators that stay distributed.

A window without ``partitionBy`` moves every row into one task. That is acceptable only over
domains whose size does not grow with the data (months, states, categories, grid cells); use
``rank_bounded`` there. ``rank_distributed`` ranks any number of rows: equal values are first
collapsed with a partial aggregation, the distinct values are cut into range buckets at
approximate quantiles, and each bucket is ranked in its own task, offset by the row counts of
the buckets above it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.sources.sinks import stored

#: A value is frequent if it holds more than one in so many rows.
TIED_SHARE = 1000


def rank_bounded(value: str, descending: bool = True, partition_by: Sequence[str] = ()) -> Column:
    """Competition rank (1 + rows with a better value) by a window, for bounded row sets."""
    order = F.col(value).desc() if descending else F.col(value).asc()
    w = Window.partitionBy(*partition_by).orderBy(order) if partition_by else Window.orderBy(order)
    return F.rank().over(w).cast("int")


def rank_distributed(df: DataFrame, value: str, rank_col: str, descending: bool = True,
                     buckets: int = 256, accuracy: int = 10000) -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows whose ``value`` is strictly better.

    ``df`` is computed once and stored. Equal values share a rank; null values get a null rank. Work per task is bounded by the
    number of distinct values in one bucket, whatever the number of rows or ties.
    """
    df = stored(df, "ranked")
    v = F.col(value)
    counts = df.where(v.isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    probs = [i / buckets for i in range(1, buckets)]
    profile = counts.agg(F.percentile_approx(value, probs, accuracy).alias("c"), F.coalesce(F.sum("_n"), F.lit(0)).alias("n")).first()
    cuts = sorted(set(profile["c"] or []))
    cut_array = F.array(*[F.lit(c) for c in cuts]) if cuts else F.array().cast(f"array<{df.schema[value].dataType.simpleString()}>")
    # Bucket b holds values in (cuts[b-1], cuts[b]]; higher buckets hold larger values.
    bucketed = counts.withColumn("_b", F.size(F.filter(cut_array, lambda c: c < v)))
    better_first = Window.orderBy(F.col("_b").desc() if descending else F.col("_b").asc())
    offsets = (
        bucketed.groupBy("_b").agg(F.sum("_n").alias("_bn"))
        .withColumn("_off", F.coalesce(
            F.sum("_bn").over(better_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .select("_b", "_off")
    )
    in_bucket = Window.partitionBy("_b").orderBy(v.desc() if descending else v.asc())
    within = F.coalesce(F.sum("_n").over(in_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranks = bucketed.join(F.broadcast(offsets), "_b").select(value, "_n", (F.col("_off") + within + 1).cast("int").alias(rank_col))
    # A value that many rows share must not send them all to one task. Fewer than TIED_SHARE values can
    # be that frequent, so their ranks are broadcast.
    tied = F.col("_n") * TIED_SHARE > profile["n"]
    frequent = F.broadcast(ranks.where(tied).drop("_n"))
    others = df.join(frequent, value, "left_anti").where(v.isNotNull()).join(ranks.where(~tied).drop("_n"), value)
    columns = [*df.columns, rank_col]
    return df.join(frequent, value).select(columns).unionAll(others.select(columns)).unionAll(
        df.where(v.isNull()).withColumn(rank_col, F.lit(None).cast("int")).select(columns))


def top_k(df: DataFrame, order: Sequence[Column], k: int, position_col: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based position; planned as a distributed top-k."""
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(position_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    position_col: str = "position") -> DataFrame:
    """The first ``k`` rows of each group with a 1-based position.

    Spark plans a partial group limit before the shuffle, so a group with many rows sends at most
    ``k`` rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(position_col, F.row_number().over(w).cast("int")).where(F.col(position_col) <= k)


def best_per_group(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals the maximum of their group; ties are all kept.

    The maxima come from a partially aggregated ``groupBy`` and are semi-joined back on the group
    and the value together, so a group holding most rows never lands in a single task.
    """
    maxima = df.groupBy(*group).agg(F.max(value).alias(value))
    return df.join(maxima, [*group, value], "left_semi")
