"""Streaming aggregations that monitor fraud rates, missing values and duplicate keys.

No watermarks are used, so late rows are always counted. Rows are partially aggregated within each
task before they reach the state, and only updated totals are written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from txnlab.functions.numeric import percent, period_index, safe_divide
from txnlab.functions.sql_text import array_literal, quoted
from txnlab.operators.cells import fill_missing_column_stats
from txnlab.operators.keys import row_fingerprint
from txnlab.operators.profile import MAX_SHARE, null_counts
from txnlab.operators.rates import MIN_SUPPORT, rate_by_group
from txnlab.operators.tables import drop_null_rows
from txnlab.schema import EMAIL_DOMAINS, KEY, LABEL, PRODUCT, TIME
from txnlab.sources.commits import KeyedTable
from txnlab.sources.key_ranges import KeyRangeTable, touched_buckets
from txnlab.streaming.job import StreamJob


class RunningTotals(StreamJob):
    """Upsert the changed rows of a streaming aggregation into the table ``totals``."""

    def __init__(self, totals: DataFrame, key: Sequence[str], out_dir: str) -> None:
        super().__init__(totals.sparkSession, out_dir)
        self._stream = totals
        self._totals = KeyedTable(self.spark, f"{out_dir}/totals", key)
        self._totals.create(totals.schema)

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "totals": self._stream.writeStream.outputMode("update").foreachBatch(
                self._store
            )
        }

    def result(self) -> DataFrame:
        return self._totals.read()

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        # A replayed batch must be recomputed, or its state is not committed. Its rows are totals
        # rather than increments, so the upsert is idempotent.
        self._totals.upsert(updates_df)


class DomainFraudRates(RunningTotals):
    """Track the fraud rate, in percent, of each email domain with at least ``min_rows`` payments."""

    def __init__(
        self, payments: DataFrame, out_dir: str, min_rows: int = MIN_SUPPORT
    ) -> None:
        key = ["column_name", "email_domain"]
        domains_df = payments.unpivot([LABEL], list(EMAIL_DOMAINS), *key)
        counts_df = rate_by_group(drop_null_rows(domains_df, key), key, LABEL)
        totals = counts_df.selectExpr(*key, "n AS total", "n_fraud AS fraud")
        super().__init__(
            totals.withColumn("fraud_rate", percent("fraud", "total")), key, out_dir
        )
        self._min_rows = min_rows

    def result(self) -> DataFrame:
        return super().result().filter(col("total") >= self._min_rows)


class DailyFraudRates(RunningTotals):
    """Track the fraud rate per product and day. Late rows update their event-time day."""

    def __init__(self, payments: DataFrame, out_dir: str) -> None:
        key = ["day_no", PRODUCT]
        with_day_df = payments.select(
            period_index(TIME).alias("day_no"), PRODUCT, LABEL
        )
        super().__init__(rate_by_group(with_day_df, key, LABEL), key, out_dir)


class SparseColumnMonitor(RunningTotals):
    """Track null rates per column and flag sparse columns that were not sparse in ``train_df``."""

    def __init__(
        self,
        payments: DataFrame,
        train_df: DataFrame,
        out_dir: str,
        max_null_rate: float = MAX_SHARE,
    ) -> None:
        self._columns = payments.columns
        self._training = train_df
        self._max_share = max_null_rate
        null_checks = ", ".join(f"{quoted(name)} IS NULL" for name in self._columns)
        counts_df = (
            payments.selectExpr(
                f"posexplode(array({null_checks})) AS (position, is_null)"
            )
            .groupBy("position")
            .agg(expr("count(*) AS n_rows"), expr("count_if(is_null) AS n_null"))
        )
        name_expr = f"{array_literal(self._columns, 'string')}[position] AS column_name"
        super().__init__(
            counts_df.selectExpr(name_expr, "n_rows", "n_null"),
            ["column_name"],
            out_dir,
        )

    def result(self) -> DataFrame:
        counts_df = fill_missing_column_stats(
            super().result(), self._columns, zero=["n_rows", "n_null"]
        )
        current_df = counts_df.withColumn("null_share", safe_divide("n_null", "n_rows"))
        null_rate = col("null_share")
        train_null_rate = col("train_null_share")
        baseline_df = null_counts(self._training).select(
            "column_name", null_rate.alias("train_null_share")
        )
        newly_sparse = (
            (null_rate > self._max_share) & (train_null_rate <= self._max_share)
        ).eqNullSafe(True)
        return current_df.join(baseline_df, "column_name", "left").withColumn(
            "newly_sparse", newly_sparse
        )


class DuplicateKeyMonitor(StreamJob):
    """Track ``n_rows`` and ``n_versions`` for each duplicate key in the table ``repeated``.

    Key cardinality is unbounded, so keys are not held in executor state. The Parquet table
    ``versions`` stores row counts per key and content hash, and each micro-batch re-aggregates
    only the affected key ranges.
    """

    def __init__(self, readings: DataFrame, out_dir: str) -> None:
        super().__init__(readings.sparkSession, out_dir)
        self._readings = readings.select(
            KEY, row_fingerprint(readings).alias("version")
        )
        self._versions = KeyRangeTable(self.spark, f"{out_dir}/versions", KEY)
        self._versions.create(
            StructType.fromDDL(f"{KEY} bigint, version binary, count bigint")
        )
        self._repeated = KeyRangeTable(self.spark, f"{out_dir}/repeated", KEY)
        self._repeated.create(
            StructType.fromDDL(f"{KEY} bigint, n_rows bigint, n_versions bigint")
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"repeated": self._readings.writeStream.foreachBatch(self._take_batch)}

    def result(self) -> DataFrame:
        return self._repeated.read()

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        buckets = touched_buckets(batch_df, KEY)
        self._versions.append(
            batch_id, batch_df.groupBy(KEY, "version").count(), buckets
        )
        key_counts_df = (
            self._versions.read(buckets)
            .groupBy(KEY)
            .agg(
                F.sum("count").alias("n_rows"),
                count_distinct("version").alias("n_versions"),
            )
        )
        self._repeated.replace(batch_id, key_counts_df.filter("n_rows > 1"), buckets)
