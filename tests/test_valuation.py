import random
import statistics

import numpy as np
import pytest
from tasador.functions.quantiles import nth_in_ranges


def _by_link(df):
    return {r["link"]: r for r in df.collect()}


def _brute_force(rows):
    out = {}
    for day, loc, link, area, price in rows:
        vals = [p for d, l, k, a, p in rows if d == day and l == loc and k != link and area * 0.7 <= a <= area * 1.3]
        out[(day, link)] = (len(vals), statistics.median(vals) if vals else None)
    return out


def test_nth_in_ranges_equals_sorting_each_range():
    rng = np.random.default_rng(5)
    for n in (1, 2, 37, 300):
        values = rng.integers(0, 50, n).astype(float)
        start = rng.integers(0, n, 200)
        end = start + 1 + rng.integers(0, n - start)
        nth = rng.integers(0, end - start)
        assert nth_in_ranges(values, start, end, nth).tolist() == [sorted(values[a:b])[k] for a, b, k in zip(start, end, nth)]
