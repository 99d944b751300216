"""Incrementally update a column profile as payments arrive, without rescanning earlier batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from txnlab.functions.numeric import SECONDS_PER_DAY, period_index
from txnlab.operators.cells import VALUE_COLUMNS, value_counts
from txnlab.operators.profile import profile_from_counts
from txnlab.plans.inputs import read_train
from txnlab.plans.profiling import PROFILE_COLUMNS
from txnlab.schema import TIME
from txnlab.sources.commits import CommitLog, Commit

_STATE_SCHEMA = "column_name string, long_value bigint, double_value double, text_value string, n bigint"
# Number of commits in one size tier that are compacted into a single commit of the next tier.
_COMMITS_PER_COMPACTION = 8


class IncrementalProfile:
    """An exact column profile, updated incrementally per batch.

    Distinct and top counts are not additive, so the state holds the count of every value. Each
    batch writes only its own counts. Size-tiered compaction rewrites each count a logarithmic
    number of times and keeps the number of commits per read small.
    """

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str]) -> None:
        self._log = CommitLog(spark, path)
        self._columns = list(columns)
        self._log.commit(0, StructType.fromDDL(_STATE_SCHEMA), batches=[], earlier=[])

    def merge(self, batch_no: int, batch_df: DataFrame) -> bool:
        """Merge a batch into the profile. Return False without reading it if already merged."""
        state = self._log.latest()
        if batch_no in state.notes["batches"]:
            return False
        commit_no, compaction_span = state.number + 1, 1
        while commit_no % (compaction_span * _COMMITS_PER_COMPACTION) == 0:
            compaction_span *= _COMMITS_PER_COMPACTION
        live_commits = self._live_pieces(state)
        counts = value_counts(batch_df, self._columns)
        if to_compact := [
            commit
            for commit in live_commits
            if commit.number > commit_no - compaction_span
        ]:
            counts = _sum_value_counts(self._log.read(to_compact).unionByName(counts))
        self._log.commit(
            commit_no,
            counts,
            batches=[*state.notes["batches"], batch_no],
            earlier=[
                commit.number for commit in live_commits if commit not in to_compact
            ],
        )
        return True

    def read(self) -> DataFrame:
        """Return the profile of all batches merged so far."""
        counts = _sum_value_counts(
            self._log.read(self._live_pieces(self._log.latest()))
        )
        return profile_from_counts(counts, self._columns).select(*PROFILE_COLUMNS)

    def _live_pieces(self, latest: Commit) -> list[Commit]:
        return [*map(self._log.piece, latest.notes["earlier"]), latest]


def _sum_value_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("column_name", *VALUE_COLUMNS).agg(F.sum("n").alias("n"))


def batches_by_period(
    payments: DataFrame, days: int = 30
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each non-empty period and its rows, using a range filter for predicate pushdown."""
    periods = payments.select(period_index(TIME, days)).distinct().collect()
    period_seconds = days * SECONDS_PER_DAY
    for (period,) in sorted(periods):
        start = period * period_seconds
        yield period, payments.filter(
            col(TIME).between(start, start + period_seconds - 1)
        )


def update_column_profile(
    spark: SparkSession, data_dir: str, out_dir: str, batch_no: int
) -> DataFrame:
    """Merge one batch of labelled payments into the profile stored in ``out_dir``."""
    batch_df = read_train(spark, data_dir)
    profile = IncrementalProfile(spark, f"{out_dir}/profile", batch_df.columns)
    profile.merge(batch_no, batch_df)
    return profile.read()


def backfill_column_profile(
    spark: SparkSession, data_dir: str, out_dir: str
) -> DataFrame:
    """Backfill the stored profile from historical labelled payments in 30-day batches.

    The period index is the batch number, so an interrupted backfill resumes where it stopped.
    """
    history_df = read_train(spark, data_dir)
    profile = IncrementalProfile(spark, f"{out_dir}/profile", history_df.columns)
    for batch_no, batch_df in batches_by_period(history_df):
        profile.merge(batch_no, batch_df)
    return profile.read()
