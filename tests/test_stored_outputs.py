"""Tests for the outputs that batch jobs write, including on reruns."""

import pyarrow.parquet as pq
import pytest
from txnlab.plans import (
    exploration,
)
from txnlab.sources.parquet import read_table, write_table


def test_exploration_writes_all_reports_for_empty_input(spark, empty_dir, tmp_path):
    metrics = dict(
        exploration.write_exploration_report(spark, empty_dir, str(tmp_path)).collect()
    )
    assert {path.stem for path in tmp_path.iterdir()} == {
        job.__name__ for job in exploration.REPORTS
    }
    null_metrics = {metric for metric, value in metrics.items() if value is None}
    assert null_metrics == {"fraud_rate", "amount_mean", "gap_days"}
    nonzero_metrics = {metric: value for metric, value in metrics.items() if value}
    assert nonzero_metrics == {"train_constant": 215, "test_constant": 214}
    assert len(metrics) == 13
