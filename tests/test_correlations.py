"""Test correlations against an exact-arithmetic reference on pairwise-complete rows."""

import math
import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tests.support import INF, NAN, assert_rows_equal
from txnlab.operators.correlations import pairwise_correlations


def exact_correlation(xs, ys):
    pairs = [p for p in zip(xs, ys) if None not in p and all(map(math.isfinite, p))]
    a, b = ([Fraction(pair[i]) for pair in pairs] for i in (0, 1))
    aa, bb, ab = (
        len(pairs) * sum(x * y for x, y in zip(u, v)) - sum(u) * sum(v)
        for u, v in ((a, a), (b, b), (a, b))
    )
    if not aa * bb:
        return len(pairs), None
    return len(pairs), math.sqrt(ab * ab / (aa * bb)) * (1 if ab > 0 else -1)


@pytest.mark.parametrize("n_tasks", [1, 7])
def test_preserves_precision_with_missing_values_offsets_and_extreme_scales(
    table, n_tasks
):
    rng = random.Random(3)
    base = [rng.gauss(0, 1) for _ in range(300)]
    columns = {
        "base": base,
        "constant": [0.1] * 300,
        "empty": [None] * 300,
        "far": [1e6 + x + rng.random() for x in base],
        "gaps": [rng.choice([None, NAN, INF, -INF, x * x, x * x]) for x in base],
        "huge": [1e300 * (x + rng.random()) for x in base],
        "mixed": [1e6 if x < 0 else rng.random() for x in base],
        "positive": [x if x > 0 else None for x in base],
        "sign": [0.3 if x > 0 else -0.7 for x in base],
        "single": [1.0] + [None] * 299,
        "tiny": [-1e-300 * x for x in base],
        "zeros": [0.0, -0.0] * 150,
    }
    df = table(
        ", ".join(f"{name} double" for name in columns), list(zip(*columns.values()))
    )
    expected = [
        (a, b, *exact_correlation(columns[a], columns[b]))
        for a, b in combinations(columns, 2)
    ]
    assert_rows_equal(
        pairwise_correlations(df.repartition(n_tasks), df.columns[::-1]), expected
    )
