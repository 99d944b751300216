"""End-to-end exploratory analysis of the four inputs, written as a directory of report tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from txnlab.operators.profile import profile
from txnlab.operators.tables import shape, union_with_source, union_all
from txnlab.plans import categories, distributions, enrichment, fraud_rates, profiling
from txnlab.plans.features import write_feature_tables
from txnlab.plans.ingestion import type_csv_inputs
from txnlab.plans.inputs import Inputs, Payments, report_per_split
from txnlab.runtime import map_concurrently, run_concurrently, new_scratch_path
from txnlab.schema import AMOUNT, EMAIL_DOMAINS, KEY, LABEL, SPLITS, TIME, feature_names
from txnlab.sources.parquet import write_table, write_tables

# Transaction columns that the reports read from the joined tables.
_JOINED_COLUMNS = (LABEL, TIME, *EMAIL_DOMAINS)


def joined_shapes(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Count the rows and columns of each split's joined table."""
    payments = Payments.read(spark, data_dir)
    shapes = {}
    for split, joined in payments.joined.items():
        columns = {
            *payments.transactions[split].columns,
            *payments.identity[split].columns,
        }
        shapes[split] = shape(joined).withColumn("n_columns", lit(len(columns)))
    return union_with_source(shapes, "split")


# Each report is written under its job's name. The widest scans are submitted first so that shorter
# reports can use the cores they leave idle.
REPORTS = (
    profiling.constant_columns,
    enrichment.key_uniqueness,
    enrichment.input_shapes,
    joined_shapes,
    enrichment.identity_coverage,
    categories.product_shares,
    categories.identity_value_shares,
    categories.card_counts_by_class,
    categories.top_email_domains,
    categories.one_sided_domains,
    categories.edu_domains,
    fraud_rates.fraud_rate_by_product,
    fraud_rates.fraud_rate_by_device_type,
    fraud_rates.fraud_rate_by_email_domain,
    distributions.identity_histograms,
    distributions.card_histograms,
    distributions.address_histograms,
    distributions.log_amount_histogram,
    distributions.amount_histograms_by_class,
    distributions.time_histograms_by_split,
    distributions.describe_amount_and_time,
    distributions.time_range_gap,
)


def write_exploration_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every exploration table to ``out_dir`` and return the summary metrics.

    The inputs are loaded once and each split is joined once, then shared by all reports.
    """
    payments = Payments.read(spark, data_dir).joined_once(_JOINED_COLUMNS)
    return _build_summary_metrics(
        _write_reports(
            spark, payments, out_dir or new_scratch_path(spark, "exploration")
        )
    )


def explore_csv_inputs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run schema inference, exploration and feature preparation on the four untyped CSV inputs.

    Write the typed ``inputs``, the ``joined`` tables, the exploration ``report`` with its
    ``headlines``, and the ``features`` to ``out_dir``; a rerun overwrites them. Return a profile of
    every joined column, including its ``inferred_type`` and an ``is_feature`` flag.
    """
    out_dir = out_dir or new_scratch_path(spark, "csv-exploration")
    types = type_csv_inputs(spark, data_dir, f"{out_dir}/inputs")
    payments = Payments.read(spark, f"{out_dir}/inputs")
    joined = write_tables(payments.joined_wide(), f"{out_dir}/joined")
    reports, feature_tables = run_concurrently(
        spark,
        lambda: _write_reports(
            spark, replace(payments, stored_join=joined), f"{out_dir}/report"
        ),
        lambda: write_feature_tables(joined, f"{out_dir}/features"),
    )
    write_table(_build_summary_metrics(reports), f"{out_dir}/report", "headlines")
    joined_types = types.filter(
        f"column_name != '{KEY}' OR endswith(table_name, '_transaction')"
    )
    joined_types = joined_types.withColumn(
        "split", substring_index("table_name", "_", 1)
    )
    is_feature = col("column_name").isin(feature_names(feature_tables["train"].columns))
    return (
        joined_types.join(report_per_split(joined, profile), ["split", "column_name"])
        .select(
            "split", "column_name", "inferred_type", "n_rows", "n_null", "n_distinct"
        )
        .withColumn("is_feature", is_feature)
    )


def _write_reports(
    spark: SparkSession, payments: Payments, out_dir: str
) -> dict[str, DataFrame]:
    reports_by_job = map_concurrently(
        spark,
        lambda job: write_table(job(spark, payments), out_dir, job.__name__),
        REPORTS,
    )
    return {job.__name__: df for job, df in reports_by_job.items()}


def _build_summary_metrics(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Build (``metric``, ``figure``) rows from the stored reports without rescanning the inputs."""

    def aggregate_by_split(metric: str, aggregate: str) -> dict[str, str]:
        return {
            f"{s}_{metric}": f"{aggregate} FILTER (WHERE split = '{s}')" for s in SPLITS
        }

    metrics_by_report = {
        "identity_coverage": {
            **aggregate_by_split("rows", "max(n_transactions)"),
            **aggregate_by_split("matched", "max(n_matched)"),
        },
        "joined_shapes": aggregate_by_split("joined", "max(n_rows)"),
        "constant_columns": aggregate_by_split("constant", "count(*)"),
        "fraud_rate_by_product": {"fraud_rate": "max(base_rate)"},
        "describe_amount_and_time": {
            "amount_mean": f"max(mean) FILTER (WHERE column_name = '{AMOUNT}')"
        },
        "one_sided_domains": {
            "purchaser_only": "count_if(only_in = 'P_emaildomain')",
            "recipient_only": "count_if(only_in = 'R_emaildomain')",
        },
        "time_range_gap": {"gap_days": "max(gap_days)"},
    }
    metric_dfs = []
    for report, metrics in metrics_by_report.items():
        entries = ", ".join(
            f"'{metric}', double({sql})" for metric, sql in metrics.items()
        )
        metric_dfs.append(reports[report].selectExpr(f"map({entries}) AS figures"))
    return union_all(metric_dfs).selectExpr("explode(figures) AS (metric, figure)")
