from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from barledger.llm.hard_negatives import exact_products, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, block int"


def brute_force(rows, is_anchor):
    """Scores every anchor with every row, with Python's whole numbers."""
    good = {}
    for key, vector, label in rows:
        if None in (key, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        if key not in good or (label, vector) < good[key]:
            good[key] = label, vector
    whole = {k: [math.floor(256 * float(np.float32(x))) for x in v] for k, (_, v) in good.items()}
    out = []
    for a in filter(is_anchor, good):
        scored = sorted((-sum(x * y for x, y in zip(whole[a], whole[k])), k) for k in good)
        for p_score, p in [(-s, k) for s, k in scored if k != a and good[k][0] == good[a][0]][:5]:
            fitting = [(-s, k) for s, k in scored if good[k][0] != good[a][0] and 80 * p_score <= -100 * s <= 100 * p_score]
            out += [(a, p, i, n, p_score, n_score) for i, (n_score, n) in enumerate(fitting[:5], 1)]
    return sorted(out)


def result(spark, rows):
    found = mine_hard_negatives(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA), F.col("vec_id") % 10 == 0)
    return sorted(map(tuple, found.collect()))


def test_products_are_exact_for_any_size():
    rng = np.random.default_rng(1)
    for width, most in ((3, 5), (64, 300), (2500, 100_000), (7, 1 << 25)):
        a, b = (rng.integers(-most, most + 1, (n, width)) for n in (5, 9))
        a[0] = b[0] = most
        b[1] = -most
        assert (exact_products(a, b) == a @ b.T).all()
    assert exact_products(np.zeros((2, 0), np.int64), np.zeros((3, 0), np.int64)).shape == (2, 3)
    with pytest.raises(ValueError):
        exact_products(np.full((1, 2), 1 << 30), np.full((1, 2), 1 << 30))


def test_matches_brute_force_with_ties_and_odd_rows(spark):
    rng = np.random.default_rng(2)
    rows = [(i, (rng.integers(-2, 5, 4) / 4).tolist(), int(rng.integers(3))) for i in range(300)]
    rows += [(1000, None, 1), (1010, [1.0, float("nan"), 0.0, 0.0], 1), (1020, [float("inf")] * 4, 0), (None, [1.0] * 4, 0),
             (1030, [1.0] * 4, None), (1040, [1.0, None, 1.0, 1.0], 0), (1050, [1.0], 0), (1060, [], 1), (0, [9.0] * 4, 7),
             rows[10], (1070, [0.5, 0.25, 0.75, 1.0], 9), (1080, [0.001, -0.001, 0.0, 100.0], 2)]
    expected = brute_force(rows, lambda k: k % 10 == 0)
    assert len(expected) > 500
    assert result(spark, rows) == expected


def test_empty_table(spark):
    assert result(spark, []) == []
