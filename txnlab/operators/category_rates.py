"""Frequency and target (fraud rate) encoding, computed out of fold to prevent target leakage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from txnlab.functions.sql_text import quoted
from txnlab.operators.cells import VALUE_COLUMNS, value_counts
from txnlab.operators.encoding import Codebook
from txnlab.operators.folds import FOLD_COLUMN


class CategoryRates:
    """Encodes categories using ``CategoryRates.count`` output. Each value, even null, is a category."""

    def __init__(self, counts: DataFrame, columns: Sequence[str]) -> None:
        self._codebook = Codebook(counts, columns)

    @staticmethod
    def count(
        df: DataFrame, columns: Sequence[str], label: str, n_folds: int
    ) -> DataFrame:
        """Compute ``value_counts`` and a ``code`` per value for labelled rows with a 1-based ``fold``.

        ``code`` is an array of the overall row and fraud counts, followed by the out-of-fold counts
        for each fold.
        """
        out_of_fold_sql = ", ".join(
            f"sum(if({FOLD_COLUMN} = {fold}, 0, {count_column}))"
            for fold in range(n_folds + 1)
            for count_column in ("n", "n_flagged")
        )
        return (
            value_counts(df, columns, [FOLD_COLUMN], label)
            .groupBy("column_name", *VALUE_COLUMNS)
            .agg(F.sum("n").alias("n"), expr(f"array({out_of_fold_sql}) AS code"))
        )

    def encode(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns plus ``totals`` and ``rates`` arrays, one entry per encoded column.

        Rows with a ``fold`` use out-of-fold counts; other rows use counts from all folds. Values
        unseen in those folds get a total of 0 and a null rate.
        """
        names = [quoted(name) for name in self._codebook.columns]
        fold_sql = f"nvl({FOLD_COLUMN}, 0)" if FOLD_COLUMN in df.columns else "0"
        passthrough_sql = f"struct({', '.join(map(quoted, keep))}) AS _kept"
        encoded_df = self._codebook.encode(
            df.selectExpr(passthrough_sql, f"2 * {fold_sql} AS _place", *names)
        )
        # Extract the two counts for the row's fold at lookup time to avoid copying the full array.
        extract_sql = (
            "code -> named_struct('n', code[_place], 'n_flagged', code[_place + 1])"
        )
        counts_sql = f"transform(array({', '.join(names)}), {extract_sql}) AS _counts"
        return encoded_df.selectExpr("_kept", counts_sql).selectExpr(
            "_kept.*",
            "transform(_counts, own -> nvl(own.n, 0)) AS totals",
            "transform(_counts, own -> if(own.n > 0, own.n_flagged / own.n, NULL)) AS rates",
        )
