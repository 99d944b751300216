"""Tests that streaming jobs match batch results regardless of arrival order, restarts and replays.

All rows, the malformed CSV line and the failures in these tests are synthetic.
"""

import itertools
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import NAN, assert_rows_equal
from txnlab.schema import AMOUNT, KEY, LABEL, PRODUCT, SCHEMAS, TIME, declared_schema
from txnlab.sources import files
from txnlab.sources.parquet import write_table
from txnlab.streaming import landing

SECONDS_PER_DAY = 86_400


class StreamingHarness:
    """Manages landing and output directories. Columns missing from a file are read as null."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.inbox = folder / "inbox"
        self.out = folder / "out"
        self._numbers = itertools.count()
        for name in (*SCHEMAS, "csv_lines"):
            (self.inbox / name).mkdir(parents=True)

    def land(self, table_name, columns, rows):
        schema = (
            columns if isinstance(columns, StructType) else declared_schema(columns)
        )
        arrow_table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
        )
        path = self.inbox / table_name / f"{next(self._numbers)}.parquet"
        # Write then rename so that a running stream never reads a partial file.
        pq.write_table(arrow_table, path.with_name("_incoming"))
        return path.with_name("_incoming").rename(path)

    def run(self, job, *args):
        return job(self.spark, str(self.inbox), str(self.out), *args)


@pytest.fixture
def site(spark, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", 2)
    return StreamingHarness(spark, tmp_path)


@pytest.fixture(params=["before_commit", "after_commit"])
def crash(request, site, monkeypatch):
    """Return a job runner that injects a mid-batch failure, so Spark must replay the batch."""
    write_json = files.write_json

    def failing_write_json(*args):
        if request.param == "after_commit":
            write_json(*args)
        raise OSError("power cut")

    def run_with_failure(job, *args):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(files, "write_json", failing_write_json)
            site.run(job, *args)

    return run_with_failure


def test_enrichment_handles_early_late_and_missing_identity_records(site, crash):
    def run_enrichment():
        return site.run(landing.follow_enrichment).select(
            KEY, AMOUNT, "has_identity", "id_30"
        )

    site.land("test_identity", [KEY, "id_30"], [(3, "early"), (9, "orphan")])
    site.land("test_transaction", [KEY, AMOUNT], [(1, 1.0), (2, 2.0)])
    assert_rows_equal(run_enrichment(), [(1, 1.0, False, None), (2, 2.0, False, None)])

    site.land("test_identity", [KEY, "id_30"], [(1, None), (1, None), (3, "with it")])
    site.land("test_transaction", [KEY, AMOUNT], [(3, 3.0)])
    crash(landing.follow_enrichment)
    assert_rows_equal(
        run_enrichment(),
        [
            *[(1, 1.0, True, None), (1, 1.0, True, None), (2, 2.0, False, None)],
            *[(3, 3.0, True, "early"), (3, 3.0, True, "with it")],
        ],
    )


def test_late_identity_record_joins_after_unrelated_and_empty_batches(site):
    for keys in ([1], [], [500, 600]):
        site.land("test_transaction", [KEY], [(key,) for key in keys])
        site.run(landing.follow_enrichment)
    site.land("test_identity", [KEY], [(1,)])
    joined = site.run(landing.follow_enrichment).select(KEY, "has_identity")
    assert_rows_equal(joined, [(1, True), (500, False), (600, False)])


def test_domain_fraud_rates_include_rows_seen_before_min_support(site):
    columns = [LABEL, "P_emaildomain", "R_emaildomain"]
    site.land(
        "train_transaction",
        columns,
        [(1, "a.test", None)] * 10 + [(0, "a.test", "")] * 39,
    )
    assert site.run(landing.follow_domain_fraud_rates).isEmpty()
    site.land("train_transaction", columns, [(0, "a.test", "a.test")])
    assert_rows_equal(
        site.run(landing.follow_domain_fraud_rates),
        [("P_emaildomain", "a.test", 50, 10, 20.0)],
    )


def test_late_row_updates_its_event_day_exactly_once(site, crash):
    columns = [TIME, PRODUCT, LABEL]
    site.land(
        "train_transaction", columns, [(5, None, 0), (300 * SECONDS_PER_DAY, "A", 1)]
    )
    site.run(landing.follow_daily_fraud_rates)
    site.land("train_transaction", columns, [(6, None, 1)])
    crash(landing.follow_daily_fraud_rates)
    site.land("train_transaction", columns, [(7, None, 1), (8, None, 1)])
    assert_rows_equal(
        site.run(landing.follow_daily_fraud_rates),
        [(0, None, 4, 3, 0.75), (300, "A", 1, 1, 1.0)],
    )


def test_file_with_old_modification_time_is_processed(site):
    site.land("train_transaction", [TIME, LABEL], [(0, 1)])
    site.run(landing.follow_daily_fraud_rates)
    os.utime(
        site.land("train_transaction", [TIME, LABEL], [(0, 0)]),
        (SECONDS_PER_DAY, SECONDS_PER_DAY),
    )
    assert_rows_equal(
        site.run(landing.follow_daily_fraud_rates), [(0, None, 2, 1, 0.5)]
    )


def test_only_newly_sparse_columns_are_flagged(site, table, tmp_path):
    train_df = table("C1 double, C2 double, C3 double", [(1.0, None, 1.0)])
    write_table(train_df, str(tmp_path), "train_transaction")

    def get_flagged_columns():
        return site.run(landing.follow_sparse_columns, str(tmp_path)).where(
            "newly_sparse"
        )

    site.land(
        "test_transaction",
        ["C1", "C2", "C3"],
        [(None, None, NAN)] * 9 + [(1.0, None, NAN)],
    )
    assert_rows_equal(get_flagged_columns(), [])
    site.land("test_transaction", ["C1"], [(None,)])
    assert_rows_equal(get_flagged_columns(), [("C1", 11, 10, 10 / 11, 0.0, True)])


def test_detects_duplicate_keys_across_batches(site, crash):
    columns = [KEY, "id_01", "id_02"]
    site.land("train_identity", columns, [(1, 0.0, NAN), (2, 1.0, None), (3, 1.0, 1.0)])
    assert site.run(landing.follow_repeated_keys).isEmpty()
    site.land(
        "train_identity", columns, [(1, -0.0, NAN), (2, None, 1.0), (2, None, 1.0)]
    )
    crash(landing.follow_repeated_keys)
    assert_rows_equal(site.run(landing.follow_repeated_keys), [(1, 2, 1), (2, 3, 2)])
