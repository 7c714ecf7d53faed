"""Hard negatives against a plain search with Python's own integers; all vectors are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pawprint.llm import hard_negatives
from pawprint.llm.hard_negatives import exact_products, mine_hard_negatives, moduli, residue_matrices

VECTORS = "vec_id long, embedding array<float>, label int, score string, Rank int"


def plain(rows, is_anchor, positives=5, negatives=5, least=80):
    usable = {}
    for i, v, label in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            usable[i] = min(usable.get(i, (label, v)), (label, v))
    whole = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, (label, v) in usable.items()}
    found = set()
    for a, (label, v) in whole.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other == label) for i, (other, w) in whole.items() if i != a)
        for s, p, _ in [x for x in scored if x[2]][:positives]:
            near = [x for x in scored if not x[2] and least * -s <= 100 * -x[0] <= 100 * -s][:negatives]
            found |= {(a, p, rank, n, -s, -t) for rank, (t, n, _) in enumerate(near, 1)}
    return found


def mined(spark, rows, **options):
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], VECTORS).repartition(3)
    return [tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") % 5 == 0, **options).collect()]


def test_products_are_exact():
    rng = np.random.default_rng(1)
    for dims, size in ((3, 10**6), (64, 200), (64, 10**7), (1000, 30000)):
        a, b = (rng.integers(-size, size, (7, dims)) for _ in range(2))
        primes = moduli(dims, int(max((a**2).sum(1).max(), (b**2).sum(1).max())))
        assert dims * max(primes) ** 2 // 4 <= 2**24 + dims * max(primes)
        got = exact_products(residue_matrices(a, primes), residue_matrices(b, primes), primes)
        assert np.array_equal(got, a @ b.T)


def test_equals_a_plain_search(spark, monkeypatch):
    rng = random.Random(3)
    near = [[rng.gauss(0, 0.3) for _ in range(6)] for _ in range(4)]
    rows = [(i, [x + rng.gauss(0, 0.05) for x in rng.choice(near)], rng.randrange(3)) for i in range(150)]
    rows += [(150 + i, [0.5, 0.25, 0.0, 0.0, 0.0, 0.0], i % 2) for i in range(40)]  # equal scores
    rows += [(200, None, 1), (201, [0.1, None], 1), (202, [float("nan")], 0), (203, [float("inf")] * 6, 0), (205, [0.2], None),
             (None, [0.1] * 6, 1), (210, [], 0), (215, [0.9], 1), rows[3], (5, [0.3] * 6, 0), (-5, [-40.0, 3.0], 2)]
    expected = plain(rows, lambda i: i % 5 == 0)
    got = mined(spark, rows)
    assert expected and len(got) == len(set(got)) and set(got) == expected
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 8)  # several blocks of anchors
    monkeypatch.setattr(hard_negatives, "TILE", 16)
    assert set(mined(spark, rows)) == expected
    assert set(mined(spark, rows, positives=2, negatives=1, least_percent=95)) == plain(rows, lambda i: i % 5 == 0, 2, 1, 95)


def test_no_rows_and_too_large_vectors(spark):
    assert mined(spark, []) == [] and mined(spark, [(1, [0.5], 0), (2, [0.5], 1)]) == []
    with pytest.raises(ValueError, match="too large"):
        mined(spark, [(5, [1e30], 0), (2, [1.0], 0)])
