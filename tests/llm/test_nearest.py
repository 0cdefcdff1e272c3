"""Nearest vectors against all inner products."""

import math

import numpy as np
from pyspark.sql import functions as F

from emporium.llm.nearest import BITS, hilbert, nearest_vectors


def test_neighbouring_keys_are_neighbouring_cells():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    order = np.argsort(hilbert(grid << (BITS - 3)))
    assert (np.abs(np.diff(grid[order], axis=0)).sum(axis=1) == 1).all()


def test_equals_all_products_with_ties_and_odd_rows(spark):
    draw = np.random.default_rng(4)
    values = draw.standard_normal((600, 12)).astype(np.float32)
    values[100:160] = values[7]
    rows = [(k, v.tolist()) for k, v in enumerate(values)]
    odd = [(1000, None), (1020, [0.0] * 12), (1040, [math.nan] * 12), (1060, [None] * 12), (1080, [math.inf] * 12), (None, rows[0][1]), rows[20]]
    vectors = spark.createDataFrame([(*r, 1.0) for r in rows + odd], "vec_id long, embedding array<float>, score double")
    found = nearest_vectors(vectors.repartition(4), F.col("vec_id") % 20 == 0).collect()
    wide = values.astype(np.float64)
    expected = []
    for q in range(0, 600, 20):
        scores = (wide * wide[q]).sum(axis=1)
        order = [int(v) for v in np.lexsort((np.arange(600), -scores)) if v != q][:20]
        expected += [(q, r + 1, v, scores[v]) for r, v in enumerate(order)]
    assert sorted(map(tuple, found)) == expected


def test_few_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert nearest_vectors(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 2.0]), (2, [-1.0, 0.0])], schema)
    assert [tuple(r) for r in nearest_vectors(few, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 0.5), (0, 2, 2, -1.0)]
