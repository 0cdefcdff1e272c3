"""Intermediate tables in the shared checkpoint folder, and bounded arrays gathered from tasks."""

from __future__ import annotations

import tempfile
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: A key is frequent if it holds more than one row in this many.
FREQUENT = 1000
#: Spark's switch for removing the shuffle files of a query when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A fresh folder for one job's intermediate Parquet tables.

    It lies under ``spark.checkpoint.dir``, which every executor of a cluster can reach, so a
    lost executor costs only the tasks it was running. Without that setting, a local session uses
    a temporary folder, and a cluster fails at once. Tables no longer needed are removed with ``drop``.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not spark.sparkContext.master.startswith("local"):
                raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
            root = tempfile.mkdtemp(prefix="emporium-")
        self.path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
        self._made: dict[str, str] = {}
        self._count = 0

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return the stored table, with its lineage cut.

        Nothing reads the shuffles behind a stored table again, so their files are removed at once.
        """
        self._count += 1
        path = f"{self.path}/{name}-{self._count}"
        before = self.spark.conf.get(SHUFFLE_CLEANUP)
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        self._made[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that this workspace wrote and nothing reads any more."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self._made[name])
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def frequent_keys(counts: DataFrame, keys: Sequence[str], rows: str) -> DataFrame:
    """Keys that hold more than one in ``FREQUENT`` of all rows, so at most ``FREQUENT`` of them.

    ``counts`` has one row per key, with its number of rows in column ``rows``.
    """
    total = counts.agg(F.sum(rows)).first()[0] or 0
    return counts.where(F.col(rows) * FREQUENT > total).select(*keys)


def join_spread(left: DataFrame, right: DataFrame, keys: Sequence[str], frequent: DataFrame) -> DataFrame:
    """Inner join where a few keys may hold most rows of ``left``.

    Rows with ``frequent`` keys stay where they are and get their few partners by broadcast. All
    others are shuffled. ``right`` must hold a bounded number of rows for each key.
    """
    frequent = F.broadcast(frequent)
    partners = F.broadcast(right.join(frequent, list(keys), "left_semi"))
    return left.join(partners, list(keys)).unionByName(
        left.join(frequent, list(keys), "left_anti").join(right, list(keys)))


def packed(array: np.ndarray) -> bytes:
    """An array as a value for ``add_up``; compressed, because many of them meet in one batch of rows."""
    return zlib.compress(array.tobytes(), 1)


def add_up(parts: DataFrame, length: int, dtype: type, combine: Callable = np.add, tasks: int = 16) -> np.ndarray:
    """Combine equal-length arrays, stored by ``packed`` in one binary column, element by element.

    At most ``tasks`` arrays reach the driver, however many ``parts`` there are.
    """

    def fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length, dtype=dtype)
        for batch in batches:
            for value in batch.column(0):
                combine(total, np.frombuffer(zlib.decompress(value.as_buffer()), dtype=dtype), out=total)
        yield pa.record_batch([pa.array([packed(total)], pa.binary())], ["part"])

    total = np.zeros(length, dtype=dtype)
    for row in parts.coalesce(tasks).mapInArrow(fold, "part binary").toLocalIterator():
        combine(total, np.frombuffer(zlib.decompress(row.part), dtype=dtype), out=total)
    return total


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents with label 0 or 1.

    The rows with the smallest id hashes are taken, so the choice is stable. Their ids are few
    enough to be broadcast, which spares the texts a shuffle.
    """
    chosen = (labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias(label))
              .orderBy(F.xxhash64("doc_id"), "doc_id", label).limit(rows))
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", label)
    return Workspace(docs.sparkSession, "labelled").write(found, label)
