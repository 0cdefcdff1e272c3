"""Text quality by a vote of the most similar labelled texts.

The terms are the words of a text, hashed, and their forms (case, closing marks, digits, immediate
repetition), which tell how it is written. Counts are weighted by rarity and reduced to a few
latent dimensions. The labelled vectors, a bounded number of them, are broadcast; every
document is compared with all of them in blocks of exact cosine products.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emporium.llm.byte_text import FOLDED_VALUES, mix, prefix_hashes, span_hashes, utf8_slices, word_spans
from emporium.llm.workspace import labelled_sample

#: Terms that are counted; the first ``FORMS`` are word forms, the others hashed words.
TERMS = 1024
FORMS = 512
#: Weight of a word against a word form; subjects differ more than styles and would outvote them.
WORD_WEIGHT = 0.2

#: Texts that are compared with all voters at once.
BLOCK_ROWS = 256

#: Kind of each byte: lower case, upper case, digit, part of a non-ASCII letter, or itself.
_KIND = np.arange(256, dtype=np.uint64) + np.uint64(10)
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[128:] = 1, 2, 3, 4


@dataclass(frozen=True)
class QualityModel:
    """Projection of term counts to latent space, and the labelled vectors that vote."""

    rarity: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def project(self, counts: np.ndarray) -> np.ndarray:
        latent = (np.log1p(counts) * self.rarity) @ self.projection
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)

    def score(self, column: pa.Array) -> np.ndarray:
        """Score of every text, 0 to 1, higher for better ones.

        Null and empty texts resemble nothing and get the vote of some fixed neighbours.
        """
        blocks = (counts[first:first + BLOCK_ROWS] for counts in term_counts(column) for first in range(0, len(counts), BLOCK_ROWS))
        return np.concatenate([np.zeros(0), *map(self.vote, blocks)])

    def vote(self, counts: np.ndarray) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        similar = self.project(counts) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        near = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(similar, near, axis=1), 1e-6) ** 8
        return np.clip((weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1), 0, 1)


def train_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000, dimensions: int = 48,
                  neighbours: int = 9) -> QualityModel:
    """Build the latent space and the voters from ``docs`` (``doc_id``, ``text``) and ``labels``.

    At most ``sample_rows`` rows of ``labels`` (``doc_id``, ``quality``) are used; only their term
    counts reach the driver. Labels other than 0 and 1 are ignored. Without any labelled row the
    model scores everything 0.5.
    """
    drawn = labelled_sample(docs, labels, "quality", sample_rows)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [c.astype(np.float32).tobytes() for block in term_counts(batch.column("text")) for c in block]
            yield pa.record_batch([batch.column("quality"), pa.array(counts, pa.binary())], ["quality", "counts"])

    found = drawn.mapInArrow(run, "quality int, counts binary").toArrow()
    labels = found.column("quality").to_numpy().astype(float)
    counts = np.frombuffer(b"".join(x.as_py() for x in found.column("counts")), dtype=np.float32).reshape(-1, TERMS)
    seen = (counts > 0).sum(axis=0)
    rarity = np.log((1 + len(counts)) / (1 + seen))
    rarity[FORMS:] *= WORD_WEIGHT
    weighted = np.log1p(counts) * rarity
    _, vectors = np.linalg.eigh(weighted.T @ weighted)
    projection = vectors[:, ::-1][:, :dimensions]
    model = QualityModel(rarity, projection, np.zeros((0, dimensions)), labels, neighbours)
    return QualityModel(rarity, projection, model.project(counts), labels, neighbours)


def term_counts(column: pa.Array) -> Iterator[np.ndarray]:
    """Counts of word forms and of hashed words, one row per text, in blocks."""
    for first, stop, data, bounds in utf8_slices(column):
        starts, ends, first_word = word_spans(data, bounds)
        rows = np.repeat(np.arange(stop - first), np.diff(first_word))
        last = ends - 1
        kinds = _KIND[data]
        form = mix(kinds[starts] + kinds[np.maximum(starts, last - 1)] * np.uint64(512) + kinds[last] * np.uint64(1 << 18))
        words = span_hashes(prefix_hashes(data, FOLDED_VALUES), starts, ends)
        again = np.zeros(len(words), dtype=bool)
        again[1:] = (words[1:] == words[:-1]) & (rows[1:] == rows[:-1])
        shape = np.where(again, 0, 1 + form % np.uint64(FORMS - 1)).astype(np.int64)
        word = FORMS + (mix(words) % np.uint64(TERMS - FORMS)).astype(np.int64)
        slots = np.concatenate([rows * TERMS + shape, rows * TERMS + word])
        yield np.bincount(slots, minlength=(stop - first) * TERMS).reshape(-1, TERMS)
