"""Scoring and filtering of documents by a trained text model."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class TextModel(Protocol):
    def score(self, column: pa.Array) -> np.ndarray: ...


def score_documents(docs: DataFrame, model: TextModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row; other columns are dropped and repeated rows repeat."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column("doc_id"), pa.array(shared.value.score(batch.column("text")))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def keep_documents(docs: DataFrame, model: TextModel, low: float = 0.0, high: float = 1.0) -> DataFrame:
    """Rows of ``docs``, with all their columns, whose ``text`` scores from ``low`` to ``high``.

    Only texts are sent to Python and only verdicts come back.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("boolean")
    def passes(text: pa.Array) -> pa.Array:
        scores = shared.value.score(text)
        return pa.array((scores >= low) & (scores <= high))

    return docs.where(passes("text"))
