"""Edge-case tests for column expressions."""

import math

from pyspark.sql.functions import expr

from tests.support import INF, NAN, assert_rows_equal
from txnlab.functions.numeric import (
    finite_or_null,
    safe_log1p,
    percent,
    period_index,
    row_mean,
    seconds_to_days,
)
from txnlab.functions.sql_text import array_literal


def test_finite_or_null_replaces_nan_and_infinity(table):
    df = table("x double", [1.5, NAN, INF, -INF, None])
    assert_rows_equal(
        df.select(finite_or_null("x")), [(1.5,), (None,), (None,), (None,), (None,)]
    )


def test_percent_is_null_for_zero_denominator(table):
    counts = table("part long, whole long", [(1, 8), (1, 0)])
    assert_rows_equal(counts.select(percent("part", "whole")), [(12.5,), (None,)])


def test_safe_log1p_is_null_at_or_below_minus_one(table):
    amounts = table("x double", [0.0, math.e - 1, -1.0, -2.0])
    assert_rows_equal(
        amounts.select(safe_log1p("x")), [(0.0,), (1.0,), (None,), (None,)]
    )


def test_row_mean_skips_missing_values(table):
    df = table(
        "a double, b double, c long",
        [(1.0, None, 3), (NAN, 5.0, None), (None, NAN, None)],
    )
    assert_rows_equal(df.select(row_mean(["a", "b", "c"])), [(2.0,), (5.0,), (None,)])


def test_period_index_is_negative_before_origin(table):
    times = table("t long", [-43_200, 0, 86_399, 86_400])
    assert_rows_equal(
        times.select(period_index("t"), seconds_to_days("t")),
        [(-1, -0.5), (0, 0.0), (0, 86_399 / 86_400), (1, 1.0)],
    )


def test_array_literal_round_trips_special_characters(spark):
    texts = [
        "it's",
        '"',
        "\\",
        "\\'",
        "${spark.master}",
        "--",
        "\n",
        "\0",
        chr(0x1F4F1),
        "",
    ]
    assert (
        spark.range(1).select(expr(array_literal(texts, "string"))).first()[0] == texts
    )
