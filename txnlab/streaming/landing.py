"""Entry points that run a streaming job on the available landing files and return its result.

``data_dir`` has one subdirectory of incoming Parquet files per input, such as ``test_transaction``.
Each call processes the files added since the last call with the same ``out_dir``, which suits
scheduled runs. To run a job continuously, construct it as shown here and call ``start``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnlab.schema import SCHEMAS
from txnlab.sources.csv_lines import FEEDS, LINE_SCHEMA
from txnlab.sources.parquet import read_table
from txnlab.streaming.enrichment import StreamEnrichment
from txnlab.streaming.ingest import FeedIngest
from txnlab.streaming.job import StreamJob, landing_stream
from txnlab.streaming.monitors import (
    DailyFraudRates,
    DomainFraudRates,
    DuplicateKeyMonitor,
    SparseColumnMonitor,
)
from txnlab.streaming.scoring import StreamScoring


def _read_landing_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return landing_stream(spark, f"{data_dir}/{name}", SCHEMAS[name])


def _process_available(job: StreamJob) -> DataFrame:
    job.catch_up()
    return job.result()


def ingest_csv_feed(
    spark: SparkSession, data_dir: str, out_dir: str, feed: str = "test_transaction"
) -> DataFrame:
    """Validate a feed's new CSV lines and append the valid records to a typed table."""
    lines_df = landing_stream(spark, f"{data_dir}/csv_lines", LINE_SCHEMA)
    return _process_available(FeedIngest(lines_df, FEEDS[feed], out_dir))


def follow_enrichment(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Incrementally join unlabelled payments with identity readings, including earlier data."""
    payments = _read_landing_stream(spark, data_dir, "test_transaction")
    readings = _read_landing_stream(spark, data_dir, "test_identity")
    return _process_available(StreamEnrichment(payments, readings, out_dir))


def follow_domain_fraud_rates(
    spark: SparkSession, data_dir: str, out_dir: str
) -> DataFrame:
    """Update the fraud rates per email domain with new labelled payments."""
    return _process_available(
        DomainFraudRates(
            _read_landing_stream(spark, data_dir, "train_transaction"), out_dir
        )
    )


def follow_daily_fraud_rates(
    spark: SparkSession, data_dir: str, out_dir: str
) -> DataFrame:
    """Update the fraud rates per day and product with new labelled payments."""
    return _process_available(
        DailyFraudRates(
            _read_landing_stream(spark, data_dir, "train_transaction"), out_dir
        )
    )


def follow_repeated_keys(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Check new identity readings for duplicate keys that would fan out payments in a join."""
    return _process_available(
        DuplicateKeyMonitor(
            _read_landing_stream(spark, data_dir, "train_identity"), out_dir
        )
    )


def follow_sparse_columns(
    spark: SparkSession, data_dir: str, out_dir: str, static_dir: str
) -> DataFrame:
    """Compare the null rates of incoming payments with the training table in ``static_dir``."""
    payments = _read_landing_stream(spark, data_dir, "test_transaction")
    train_df = read_table(spark, static_dir, "train_transaction")
    return _process_available(SparseColumnMonitor(payments, train_df, out_dir))


def score_payment_stream(
    spark: SparkSession, data_dir: str, out_dir: str, static_dir: str, model_dir: str
) -> DataFrame:
    """Score new payments with a saved model and the identity table in ``static_dir``."""
    payments = _read_landing_stream(spark, data_dir, "test_transaction")
    identity_df = read_table(spark, static_dir, "test_identity")
    return _process_available(StreamScoring(payments, identity_df, model_dir, out_dir))
