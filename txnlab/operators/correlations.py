"""Pairwise Pearson correlations for many columns, using the rows where both values are finite.

One SQL aggregate per pair does not scale to thousands of pairs, so each task uses matrix
multiplication on its partition and emits only the per-pair moments. Moments are centred on each
pair's means to avoid precision loss when values are far from zero.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from txnlab.functions.sql_text import is_finite_sql, quoted
from txnlab.operators.cells import VALUE_PLACEHOLDER, column_stats
from txnlab.runtime import literal_table
from txnlab.workers import distribute_library

# Correlations below this magnitude are treated as rounding error and reported as 0.
EPSILON = 1e-9

_BLOCK_ROWS = 2048
_MOMENTS_SCHEMA = (
    "pair long, n long, mean_a double, mean_b double, aa double, bb double, ab double"
)


@dataclass(frozen=True)
class _Moments:
    """Pairwise moment matrices. Entry ``[a, b]`` describes column b where a and b are both finite.

    ``squares`` holds the sum of b's squared deviations, and ``products`` the sum of the
    cross-products of a's and b's deviations.
    """

    n: np.ndarray
    means: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> _Moments:
        """Compute moments, treating NaN as missing. Columns with the same NaN mask share a pass."""
        is_valid = ~np.isnan(values)
        n_columns = values.shape[1]
        n, means, squares, products, residual_sums = np.zeros((5, n_columns, n_columns))
        columns_by_mask: dict[bytes, list[int]] = {}
        for column in np.flatnonzero(is_valid.any(axis=0)):
            columns_by_mask.setdefault(is_valid[:, column].tobytes(), []).append(column)
        for group in columns_by_mask.values():
            row_mask = is_valid[:, group[0]]
            deviations = values[row_mask]
            valid_mask = is_valid[row_mask]
            n[group] = counts = valid_mask.sum(axis=0)
            # Subtract the minimum so that a constant column has exactly zero deviations.
            minima = np.nan_to_num(np.fmin.reduce(deviations, axis=0))
            deviations = np.fmax(deviations - minima, 0)
            shifted_means = deviations.sum(axis=0) / np.maximum(counts, 1)
            deviations -= shifted_means
            deviations *= valid_mask
            means[group], residual_sums[group] = minima + shifted_means, deviations.sum(
                axis=0
            )
            squares[group] = np.einsum("rc,rc->c", deviations, deviations)
            products[group] = deviations[:, group].T @ deviations
        # Correct for centring column a on all its valid rows rather than those shared with b.
        products -= (means.T - np.diag(means)[:, None]) * residual_sums
        return cls(n, means, squares, products)

    def merged(self, other: _Moments) -> _Moments:
        """Merge two sets of moments using the update formula of Chan, Golub and LeVeque."""
        n = self.n + other.n
        delta = other.means - self.means
        weight = other.n / np.maximum(n, 1)
        return _Moments(
            n,
            self.means + delta * weight,
            self.squares + other.squares + delta * delta * self.n * weight,
            self.products + other.products + delta * delta.T * self.n * weight,
        )

    def by_pair(self) -> pa.RecordBatch:
        """Return one row per column pair, numbered in ``itertools.combinations`` order."""
        a, b = np.triu_indices(len(self.n), 1)
        return pa.record_batch(
            {
                "pair": np.arange(len(a)),
                "n": self.n[a, b].astype(np.int64),
                "mean_a": self.means[b, a],
                "mean_b": self.means[a, b],
                "aa": self.squares[b, a],
                "bb": self.squares[a, b],
                "ab": self.products[a, b],
            }
        )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_a``, ``column_b``, ``n`` and ``correlation`` per pair, names in sorted order.

    The correlation is null if either column has fewer than two distinct values in the pair's ``n``
    rows. ``df`` is scanned twice; the first pass finds each column's scale to prevent overflow
    when squaring.
    """
    spark, names = df.sparkSession, sorted(columns)
    distribute_library(spark)
    max_abs_agg = {
        "largest": f"max(if({is_finite_sql(VALUE_PLACEHOLDER)}, abs(double({VALUE_PLACEHOLDER})), 0D))"
    }
    magnitudes = dict(column_stats(df, names, max_abs_agg).collect())
    _, exponents = np.frexp([magnitudes.get(name, 0.0) for name in names])

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block_moments = (
            _Moments.of(np.ldexp(block, -exponents))
            for block in _iter_row_blocks(batches)
        )
        yield reduce(
            _Moments.merged, block_moments, _Moments.of(np.empty((0, len(names))))
        ).by_pair()

    numeric_df = df.selectExpr(*(f"double({quoted(name)})" for name in names))
    moments_df = numeric_df.mapInArrow(
        compute_partition_moments, _MOMENTS_SCHEMA
    ).filter("n > 0")
    pairs_df = literal_table(
        spark,
        [(pair_id, *pair) for pair_id, pair in enumerate(combinations(names, 2))],
        "pair long, column_a string, column_b string",
    )
    return (
        pairs_df.join(_aggregate_moments(moments_df), "pair", "left")
        .drop("pair")
        .fillna({"n": 0})
    )


def _iter_row_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield matrices of at most ``_BLOCK_ROWS`` rows, replacing nulls and infinities with NaN."""
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_ROWS):
            block = (
                batch.slice(start, _BLOCK_ROWS).to_tensor(null_to_nan=True).to_numpy()
            )
            yield np.where(np.isfinite(block), block, np.nan)


def _aggregate_moments(moments_df: DataFrame) -> DataFrame:
    """Aggregate per-partition moments into ``n`` and ``correlation`` for each pair."""
    pair_window = Window.partitionBy("pair")
    n = col("n")
    for mean in ("mean_a", "mean_b"):
        moments_df = moments_df.withColumn(
            mean, col(mean) - F.min(mean).over(pair_window)
        )
        pooled_mean = F.sum(n * col(mean)).over(pair_window) / F.sum(n).over(
            pair_window
        )
        moments_df = moments_df.withColumn(mean, col(mean) - pooled_mean)
    aa, bb, ab = (
        f"sum({x}{y} + n * mean_{x} * mean_{y})" for x, y in ("aa", "bb", "ab")
    )
    correlation_sql = f"try_divide({ab}, sqrt({aa}) * sqrt({bb})) AS r"
    clamped_sql = (
        f"CASE WHEN abs(r) < {EPSILON} THEN 0D WHEN abs(r) > 1 THEN sign(r) ELSE r END"
    )
    return (
        moments_df.groupBy("pair")
        .agg(expr(correlation_sql), F.sum(n).alias("n"))
        .selectExpr("pair", "n", f"{clamped_sql} AS correlation")
    )
