"""Mixing documents of several sources so that each source reaches a target share of words.

The words of each source are added up once. Its repetition rate is the target over that sum, and a
document is emitted ``floor(rate)`` times plus once more with a probability equal to the rest, drawn
from a hash. All steps are DataFrame expressions, so texts never leave the JVM.

Independent draws would let one long document push a source far off its target. Documents that hold
more than a ten-thousandth of their source's words, of which there are fewer than 10,000 in any
source, therefore share one hashed number: ordered by length, their draws are spaced evenly, which
keeps each document's probability but holds the total within the longest document's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.workspace import Workspace

#: A document is long if its words times this number exceed those of its source.
LONG_SHARE = 10_000

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition above the row number


def word_count(text: Column) -> Column:
    """Words between spaces, tabs and line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_sizes(docs: DataFrame) -> DataFrame:
    """``source`` and its words, ``source_size``; documents without a source form one of their own."""
    return docs.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("source_size"))


def cycle_weights(sizes: DataFrame, weights: Sequence[float], work: Workspace) -> DataFrame:
    """Add ``weight``: the given weights in turn over the sources in code-point order, null last.

    Sources are numbered by a distributed sort, so their number may grow with the data.
    """
    row = F.monotonically_increasing_id()
    ordered = work.write(sizes.orderBy(F.col("source").asc_nulls_last()).withColumn("row", row), "ordered-sources")
    task = F.shiftright("row", _ROW_BITS).alias("task")
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = ordered.groupBy(task).count().select("task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    place = F.col("before") + F.col("row").bitwiseAND((1 << _ROW_BITS) - 1)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return (ordered.withColumn("task", task).join(before, "task")
            .select("source", "source_size", F.get(cycle, F.pmod(place, F.lit(len(weights))).cast("int")).alias("weight")))


def source_targets(weighted: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target``: words each source should give, ``share`` times all words in total.

    The total is dealt by ``weight``. A target stops at ``most`` times the source's words, and what is
    beyond that is dealt again among the others until no target is too large.
    """
    limit = F.col("source_size") * F.lit(float(most))
    level, full = 0.0, -1
    while True:
        above = F.col("weight") * F.lit(level) > limit
        seen = weighted.agg(
            F.count_if(above).alias("full"), F.sum("source_size").alias("words"),
            F.sum(F.when(above, limit).otherwise(0.0)).alias("taken"),
            F.sum(F.when(above, 0.0).otherwise(F.col("weight"))).alias("weight")).first()
        if seen["full"] == full or not seen["words"]:
            break
        full = seen["full"]
        if not seen["weight"]:  # every source is at its limit
            level = float("inf")
            break
        level = (share * seen["words"] - seen["taken"]) / seen["weight"]
    return weighted.withColumn("target", F.least(F.col("weight") * F.lit(level), limit))


def mix_sources(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """How often the mix takes every document, so that each source comes near its target.

    ``targets`` has one row for each source, with ``source_size`` and ``target``. Returns ``doc_id``,
    ``source``, ``text``, ``size`` (words), ``source_size``, ``target`` and ``copies``; other columns
    are dropped. The draws depend on ``seed``, ``doc_id`` and sizes only, so a rerun agrees. Repeated
    rows are decided each on their own if long, and together if short. A null text has no words; a
    document whose source has no words is taken 0 times.
    """
    sized = docs.select("doc_id", "source", "text", word_count(F.col("text")).alias("size"))
    rates = targets.select(F.col("source").alias("of"), "source_size", "target",
                           F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("rate"))
    rated = sized.join(rates, F.col("source").eqNullSafe(F.col("of"))).drop("of") \
        .withColumn("rest", F.col("rate") - F.floor("rate"))
    is_long = F.col("size") * LONG_SHARE > F.col("source_size")
    short = rated.where(~is_long).withColumn("extra", (_draw(seed, F.col("doc_id")) < F.col("rest")).cast("int"))
    by_length = Window.partitionBy("source").orderBy(F.col("size").desc(), F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
    steps = F.row_number().over(by_length)
    shared = _draw(seed, F.coalesce("source", F.lit("")))
    spaced = F.floor(shared + steps * F.col("rest")) - F.floor(shared + (steps - 1) * F.col("rest"))
    long = rated.where(is_long).withColumn("extra", spaced.cast("int"))
    return short.unionByName(long).select(
        "doc_id", "source", "text", "size", "source_size", "target", (F.floor("rate") + F.col("extra")).cast("int").alias("copies"))


def emit_copies(mixed: DataFrame) -> DataFrame:
    """The mixed corpus: each document repeated as often as ``copies`` says, ``copy`` counting from 0."""
    taken = mixed.where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))).drop("copies")


def _draw(seed: int, key: Column) -> Column:
    """Uniform number from 0 to below 1 that depends on ``seed`` and ``key`` alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / F.lit(float(1 << 53))
