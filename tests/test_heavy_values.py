"""Tests for heavy-hitter detection."""

import pytest

from tests.support import INF, assert_rows_equal, collect_sorted_rows
from txnlab.operators import cells


def test_stable_distributions_need_only_one_pass(spark, monkeypatch):
    calls, unpivot = [], cells._unpivot
    monkeypatch.setattr(
        cells, "_unpivot", lambda *args: calls.append(args) or unpivot(*args)
    )
    df = spark.range(1_000).selectExpr(
        "if(id % 20 = 0, id + 1, 0) AS zero",
        "if(id % 25 = 0, id / 2, NULL) AS sparse",
        "if(id % 50 = 0, 'b', 'a') AS text",
        "if(id % 50 = 0, 1D, double('-Infinity')) AS endless",
        "id % 3 AS even",
    )
    expected = [
        ("zero", 0, None, None, 950, 0.95),
        ("sparse", None, None, None, 960, 0.96),
        ("text", None, None, "a", 980, 0.98),
        ("endless", None, -INF, None, 980, 0.98),
    ]
    assert_rows_equal(cells.find_heavy_hitters(df, df.columns, 0.9), expected)
    assert len(calls) == 1


@pytest.mark.parametrize("share", [0.3, 0.9])
def test_counts_are_exact_when_first_rows_are_unrepresentative(spark, share):
    df = spark.range(10_000).selectExpr(
        "if(id < 500, 1, 2) AS higher",
        "if(id < 500, 'b', '') AS lower",
        "if(id < 500, NULL, 7) AS late",
        "if(id < 500, 7, NULL) AS early",
        "if(id < 500, 1D, double('NaN')) AS late_nan",
        "if(id < 9500, double('NaN'), 1D) AS early_nan",
        "double(if(id % 2 = 0, '-0.0', '0.0')) AS zeros",
        "id % 3 AS thirds",
        "id",
    )
    counts = cells.value_counts(df, df.columns).selectExpr("*", "n / 10000 AS share")
    expected = collect_sorted_rows(counts.filter(f"share > {share}"))
    assert_rows_equal(cells.find_heavy_hitters(df, df.columns, share), expected)
