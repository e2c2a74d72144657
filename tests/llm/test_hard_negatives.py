"""Hard negatives against brute force; all vectors are made up."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidyzone.llm import hard_negatives


def brute_force(rows):
    ids, labels, vectors = (np.array(x) for x in zip(*rows))
    found = []
    for anchor in np.flatnonzero(ids % 7 == 0):
        scores = vectors @ vectors[anchor]
        order = np.lexsort((ids, -scores))
        alike = labels == labels[anchor]
        for positive in [i for i in order if alike[i] and ids[i] != ids[anchor]][:5]:
            top = scores[positive]
            fits = [i for i in order if not alike[i] and 50 * top <= 100 * scores[i] <= 95 * top]
            found += [(ids[anchor], ids[positive], k + 1, ids[i], top, scores[i]) for k, i in enumerate(fits[:3])]
    return sorted(tuple(map(int, row)) for row in found)


@pytest.mark.parametrize("spread", [1, 30])
def test_negatives_are_the_best_in_the_window(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK", 150)
    monkeypatch.setattr(hard_negatives, "LEAF", 8)
    rnd = np.random.default_rng(spread)
    centres = rnd.integers(-200, 200, (6, 5))
    near = centres[rnd.integers(0, 6, 500)] + rnd.integers(-spread, spread + 1, (500, 5))
    near[:60] = near[0]  # many equal vectors
    rows = [(i, int(rnd.integers(0, 4)), v.tolist()) for i, v in enumerate(near)]
    odd = [(700, None, [1.0] * 5), (707, 1, None), (714, 1, [1.0, None, 1.0, 1.0, 1.0]), (721, 1, [math.nan] * 5)]
    odd += [(728, 2, [math.inf, 0.0, 0.0, 0.0, 0.0]), (None, 2, [900.0] * 5)]
    plain = [(i, label, [float(x) for x in v]) for i, label, v in rows]
    table = spark.createDataFrame(plain + odd, "vec_id long, label int, vector array<double>").repartition(3)
    found = hard_negatives.mine(table, F.col("vec_id") % 7 == 0).collect()
    assert sorted(tuple(map(int, r)) for r in found) == brute_force(rows)


def test_search_skips_far_nodes():
    rnd = np.random.default_rng(3)
    centres = rnd.normal(0, 100, (40, 8))
    vectors = np.repeat(centres, 100, axis=0) + rnd.normal(0, 0.1, (4000, 8))
    tree = hard_negatives.build_tree(np.arange(4000), np.zeros(4000, dtype=np.int64), vectors)
    for level, start in zip(tree.widths, np.cumsum(tree.widths) - tree.widths):
        assert level <= 4000 // hard_negatives.LEAF or start == 0
    assert tree.radii[-tree.widths[-1] :].max() < tree.radii[0]


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, vector array<double>")
    assert hard_negatives.mine(empty, F.lit(True)).count() == 0
