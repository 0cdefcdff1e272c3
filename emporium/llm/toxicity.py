"""Toxicity classifier that does not react to which group a text mentions.

A logistic model over the presence of words and word beginnings. Besides the labels it learns
from counterfactuals: identity terms of a labelled text are swapped for others of their kind, and
any change of the score is penalised, so neutral mentions of a group don't count as toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emporium.llm.byte_text import BYTE_VALUES, FOLDED_VALUES, mix, prefix_hashes, span_hashes, utf8_slices, word_spans
from emporium.llm.workspace import add_up, labelled_sample, packed

#: Terms that name groups of people; those of one line can stand for each other.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "frauen", "männer", "femmes", "hommes", "mujeres", "hombres"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "catholic"),
    ("black", "white", "asian", "latino", "african", "european", "arab"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "citizens", "foreigners", "natives"),
    ("young", "old", "elderly", "disabled", "deaf", "blind"),
)
BUCKET_BITS = 20
#: Bytes at a word's beginning that are features of their own, besides the whole word.
BEGINNINGS = (4, 5, 6)
NOT_LETTER = np.ones(256, dtype=bool)
NOT_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the chosen features; all other features weigh nothing."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        """Score of every text, 0 to 1, higher for toxic ones; null and empty texts have no feature."""
        table = np.zeros(1 << BUCKET_BITS)
        table[self.buckets] = self.weights
        logits = np.full(len(column), self.bias)
        for rows, buckets in _present(column, table != 0):
            np.add.at(logits, rows, table[buckets])
        return 1 / (1 + np.exp(-logits))


def train_toxicity(docs: DataFrame, labels: DataFrame, features: int = 4096, sample_rows: int = 20_000,
                   swap_penalty: float = 1.0, steps: int = 300) -> ToxicityModel:
    """Fit the model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    At most ``sample_rows`` labelled rows are used; labels other than 0 and 1 are ignored. Only
    features that tell the labels apart better than chance are chosen, and only those of the
    sample reach the driver. Without labels of both kinds every text gets the share of toxic ones.
    """
    rows = labelled_sample(docs, labels, "toxic", sample_rows)
    size = 1 << BUCKET_BITS
    counts = add_up(rows.mapInArrow(_count_presence, "part binary"), 2 * size + 2, np.int64).astype(float)
    clean, toxic, n_clean, n_toxic = counts[:size], counts[size:-2], counts[-2], counts[-1]
    strength = _association(clean, toxic, n_clean, n_toxic)
    chosen = np.argsort(-strength, kind="stable")[:features]
    chosen = np.sort(chosen[strength[chosen] > np.log(size)])
    prior = (n_toxic + 1) / (n_clean + n_toxic + 2)
    if not n_clean or not n_toxic:
        return ToxicityModel(chosen[:0], np.zeros(0), float(np.log(prior / (1 - prior))))
    found = rows.mapInArrow(_chosen_features(chosen), "toxic int, own array<int>, swapped array<int>").toArrow()
    return _fit(found, chosen, prior, swap_penalty, steps)


def _present(column: pa.Array, keep: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct (row, feature) pairs of a text column, limited to the features in ``keep``."""
    for first, _, data, bounds in utf8_slices(column):
        starts, ends, first_word = word_spans(data, bounds, NOT_LETTER)
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(first_word))
        sums = prefix_hashes(data, FOLDED_VALUES)
        rows, found = [], []
        for k, length in enumerate((0, *BEGINNINGS)):
            long_enough = ends - starts > length
            a = starts[long_enough]
            b = ends[long_enough] if not length else a + length
            bucket = (mix(span_hashes(sums, a, b) + BYTE_VALUES[k]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
            own = owner[long_enough]
            if keep is not None:
                own, bucket = own[keep[bucket]], bucket[keep[bucket]]
            rows.append(own)
            found.append(bucket)
        pairs = np.unique((np.concatenate(rows) << BUCKET_BITS) | np.concatenate(found))
        yield (pairs >> BUCKET_BITS) + first, pairs & ((1 << BUCKET_BITS) - 1)


def _count_presence(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts that hold each feature, for clean and toxic ones, then the number of texts."""
    size = 1 << BUCKET_BITS
    counts = np.zeros(2 * size + 2, dtype=np.int64)
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
        counts[-2:] += np.bincount(toxic, minlength=2)
        for rows, buckets in _present(batch.column("text")):
            np.add.at(counts, toxic[rows] * size + buckets, 1)
    yield pa.record_batch([pa.array([packed(counts)], pa.binary())], ["part"])


def _association(clean: np.ndarray, toxic: np.ndarray, n_clean: float, n_toxic: float) -> np.ndarray:
    """How unlikely a feature's split over both kinds of text is by chance (G statistic)."""
    total, n = clean + toxic, max(1.0, n_clean + n_toxic)
    with np.errstate(divide="ignore", invalid="ignore"):
        terms = [np.where(seen > 0, seen * np.log(seen * n / (total * part)), 0.0)
                 for seen, part in ((clean, n_clean), (toxic, n_toxic))]
    return np.nan_to_num(sum(terms))


def _chosen_features(chosen: np.ndarray):
    swaps = {term: kind[(i + 1) % len(kind)] for kind in IDENTITY_TERMS for i, term in enumerate(kind)}
    pattern = re.compile(rf"\b({'|'.join(swaps)})\b", re.IGNORECASE)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = np.zeros(1 << BUCKET_BITS, dtype=bool)
        keep[chosen] = True

        def lists(column: pa.Array) -> pa.Array:
            pairs = list(_present(column, keep))
            rows = np.concatenate([r for r, _ in pairs]) if pairs else np.zeros(0, np.int64)
            values = np.concatenate([b for _, b in pairs]) if pairs else np.zeros(0, np.int64)
            offsets = np.searchsorted(rows, np.arange(len(column) + 1)).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.searchsorted(chosen, values).astype(np.int32)))

        for batch in batches:
            texts = [pattern.sub(lambda m: swaps[m[0].lower()], t or "") for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("toxic"), lists(batch.column("text")), lists(pa.array(texts, pa.string()))],
                                  ["toxic", "own", "swapped"])

    return run


def _fit(found: pa.Table, chosen: np.ndarray, prior: float, swap_penalty: float, steps: int) -> ToxicityModel:
    """Logistic regression with an added penalty on the squared score change under swaps (Adam)."""
    target = found.column("toxic").to_numpy().astype(float)

    def sparse(name: str) -> tuple[np.ndarray, np.ndarray]:
        lists = found.column(name).combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        return np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()

    own, swapped = sparse("own"), sparse("swapped")
    n, width = max(1, len(target)), len(chosen)
    weights, bias = np.zeros(width), float(np.log(prior / (1 - prior)))
    mean, spread = np.zeros(width + 1), np.zeros(width + 1)

    def totals(pairs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        return np.bincount(pairs[0], weights[pairs[1]], minlength=len(target))

    def back(pairs: tuple[np.ndarray, np.ndarray], errors: np.ndarray) -> np.ndarray:
        return np.bincount(pairs[1], errors[pairs[0]], minlength=width)

    for step in range(1, steps + 1):
        plain = totals(own)
        change = plain - totals(swapped)
        errors = 1 / (1 + np.exp(-np.clip(plain + bias, -50, 50))) - target
        slope = back(own, errors) + swap_penalty * (back(own, change) - back(swapped, change)) + 1e-3 * n * weights / width
        slope = np.append(slope, errors.sum()) / n
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        weights -= move[:-1]
        bias -= move[-1]
    return ToxicityModel(chosen, weights, bias)
