"""Hard negatives against a plain search, on vectors made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourcast.llm.hard_negatives import mine_negatives, products

SCHEMA = "vec_id bigint, embedding array<float>, label int, rank string, score string, id string"


@pytest.mark.parametrize("limit", [1, 150, 4000, 2**24])
def test_products_are_exact(limit):
    rng = np.random.default_rng(limit)
    a, c = rng.integers(-limit, limit, (7, 48), endpoint=True), rng.integers(-limit, limit // 2, (31, 64), endpoint=True)
    assert (products(a, c) == np.pad(a, ((0, 0), (0, 16))).astype(object) @ c.astype(object).T).all()


def _plain(rows, positives=5, negatives=10):
    usable = [(i, [math.floor(256 * x) for x in v], k) for i, v, k in rows
              if i is not None and v is not None and k is not None and all(x is not None and math.isfinite(x) for x in v)]
    for i, v, k in usable:
        if i % 10 == 0:
            scored = sorted((-sum(a * b for a, b in zip(v, w)), j, m) for j, w, m in usable)
            for p, j, m in [x for x in scored if x[2] == k and x[1] != i][:positives]:
                fits = [x for x in scored if x[2] != k and 30 * -p <= 100 * -x[0] <= 90 * -p][:negatives]
                yield from ((i, j, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fits, 1))


@pytest.mark.parametrize("portion", [7, 10**6])
def test_equals_a_plain_search(spark, portion):
    rng = random.Random(2)
    value = lambda: float(np.float32(rng.gauss(0.1, 0.2)))
    rows = [(i, [value() for _ in range(8)], rng.randrange(3)) for i in range(300)]
    rows += [(300 + i, rows[i][1], i % 3) for i in range(60)]  # ties
    rows += [(400, None, 1), (410, [], 1), (420, [value()] * 5, 2), (430, [0.1, None], 2), (440, [math.nan] * 8, 0), (450, [math.inf] * 8, 0), (460, [value()] * 8, None), (None, [value()] * 8, 1)]
    frame = spark.createDataFrame([(*r, "a", "b", "c") for r in rows], SCHEMA).repartition(4)
    found = mine_negatives(frame, F.col("vec_id") % 10 == 0, portion=portion)
    assert sorted(map(tuple, found.collect())) == sorted(_plain(rows))
    assert mine_negatives(frame.limit(0), F.lit(True)).isEmpty()
