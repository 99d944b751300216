"""Stream-stream join of payments with identity readings that may be early, late or missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from txnlab.operators.joins import left_join_details
from txnlab.operators.tables import select_columns, union_with_source, union_all
from txnlab.runtime import run_concurrently
from txnlab.schema import KEY
from txnlab.sources.key_ranges import KeyRangeTable, touched_buckets
from txnlab.streaming.job import StreamJob


def read_enriched(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the ``StreamEnrichment`` left join from ``out_dir``, adding a ``has_identity`` flag."""
    matched, pending = (
        _open_table(spark, out_dir, name) for name in ("matched", "waiting")
    )
    # Each batch writes the ``waiting`` table last, so both are complete up to its latest batch.
    batch_id = pending.last_batch()
    return union_all(
        table.read(batch_id=batch_id).withColumn("has_identity", lit(table is matched))
        for table in (matched, pending)
    )


class StreamEnrichment(StreamJob):
    """Incrementally maintain the left join of two streams, allowing arbitrarily late data.

    Spark's built-in stream-stream outer join requires a watermark and drops late rows. This job
    stores ``payments`` and ``readings`` in Parquet instead. Joined rows are appended to
    ``matched``, and a payment stays in ``waiting`` until its first reading arrives. Each
    micro-batch reads and rewrites only the affected key ranges.
    """

    def __init__(self, payments: DataFrame, readings: DataFrame, out_dir: str) -> None:
        super().__init__(payments.sparkSession, out_dir)
        self._sides = {"payments": payments, "readings": readings}
        schemas = {
            "payments": payments.schema,
            "readings": readings.schema,
            "matched": StructType([*payments.schema, *readings.drop(KEY).schema]),
            "waiting": payments.schema,
        }
        self._tables = {
            name: _open_table(self.spark, out_dir, name) for name in schemas
        }
        for name, table in self._tables.items():
            table.create(schemas[name])

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "joined": union_with_source(self._sides, "side").writeStream.foreachBatch(
                self._take_batch
            )
        }

    def result(self) -> DataFrame:
        return read_enriched(self.spark, self.out_dir)

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        payments, readings, matched, pending = self._tables.values()
        last_batch_id = pending.last_batch()
        if batch_id <= last_batch_id or not (buckets := touched_buckets(batch_df, KEY)):
            return
        new_payments_df, new_readings_df = (
            select_columns(batch_df.filter(col("side") == side), stream.columns)
            for side, stream in self._sides.items()
        )
        run_concurrently(
            self.spark,
            lambda: payments.append(batch_id, new_payments_df, buckets),
            lambda: readings.append(batch_id, new_readings_df, buckets),
        )
        all_readings_df = readings.read(buckets)
        new_matches_df = _join_matched_rows(new_payments_df, all_readings_df)
        late_matches_df = _join_matched_rows(
            payments.read(buckets, last_batch_id), new_readings_df
        )
        matched.append(batch_id, late_matches_df.unionByName(new_matches_df), buckets)
        unmatched_df = pending.read(buckets).unionByName(new_payments_df)
        unmatched_df = unmatched_df.join(
            all_readings_df.select(KEY).distinct(), KEY, "left_anti"
        )
        pending.replace(batch_id, unmatched_df, buckets)


def _open_table(spark: SparkSession, out_dir: str, name: str) -> KeyRangeTable:
    return KeyRangeTable(spark, f"{out_dir}/{name}", KEY)


def _join_matched_rows(payments: DataFrame, readings: DataFrame) -> DataFrame:
    return (
        left_join_details(payments, readings, KEY, flag="_matched")
        .filter("_matched")
        .drop("_matched")
    )
