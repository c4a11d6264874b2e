import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tasador.llm import hard_negatives
from tasador.llm.hard_negatives import exact_products, mine_hard_negatives, residue_primes

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, score double"


def expected(rows, every):
    """The same by comparing every anchor with every row."""
    usable = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    score = lambda a, b: sum(x * y for x, y in zip(usable[a][0], usable[b][0]))
    found = []
    for anchor in (i for i in usable if i % every == 0):
        scored = sorted((-score(anchor, i), i) for i in usable)
        positives = [(s, i) for s, i in scored if i != anchor and usable[i][1] == usable[anchor][1]][:5]
        for p, positive in positives:
            near = [(s, i) for s, i in scored if usable[i][1] != usable[anchor][1] and -50 * p <= -100 * s <= -95 * p][:3]
            found += [(anchor, positive, n, i, -p, -s) for n, (s, i) in enumerate(near, 1)]
    return sorted(found)


def mined(spark, rows, every):
    table = spark.createDataFrame([(*r, "x", 0.5) for r in rows], SCHEMA)
    return sorted(map(tuple, mine_hard_negatives(table, F.col("vec_id") % every == 0).collect()))


@pytest.mark.parametrize("tile", [1 << 19, 1 << 8])
def test_equals_comparing_all(spark, monkeypatch, tile):
    monkeypatch.setattr(hard_negatives, "TILE_NUMBERS", tile)
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=6).round(1)], int(rng.integers(3))) for i in range(150)]
    rows += [(i, rows[i % 7][1], i % 2) for i in range(150, 180)]  # ties
    rows += [(200, None, 1), (205, [1.0], None), (210, [1.0, None], 1), (215, [float("nan")], 1), (220, [float("inf")], 1),
             (225, [], 1), (230, [0.5], 9), (235, [-0.3, 2.0], 2)]
    assert mined(spark, rows, 5) == expected(rows, 5)


def test_repeated_rows_count_once_and_empty_tables(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [0.9, 0.1], 1), (2, [0.7, 0.1], 2)]
    assert mined(spark, rows * 2, 10) == expected(rows, 10) != []
    assert mined(spark, [(None, [1.0], 1), (0, [1.0], None)], 10) == []


@pytest.mark.parametrize(("width", "size"), [(1, 2**27), (3, 300), (64, 256), (1500, 40_000)])
def test_products_are_exact(width, size):
    rng = np.random.default_rng(width)
    a, b = (rng.integers(-size, size, (n, width), endpoint=True) for n in (7, 9))
    a[0] = b[0] = size
    b[1] = -size
    assert (exact_products(a, b, width * size**2) == a @ b.T).all()
    primes = residue_primes(min(width, 1024), width * size**2)
    assert all(min(width, 1024) * (p // 2)**2 <= 2**24 for p in primes)
