"""Append-only outputs with atomic commits that stay consistent if a job fails midway.

Each commit writes its data to a uniquely named Parquet directory, then publishes it with a small
JSON record. Readers only follow commit records, so they never see partial writes, and nothing is
ever overwritten or deleted. Each output supports a single writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructType

from txnlab.operators.tables import union_all
from txnlab.runtime import literal_table
from txnlab.sources import files

_MAX_CACHED_COMMITS = 256


@dataclass(frozen=True)
class Commit:
    """A commit's number, data path (``None`` if schema-only), schema and writer metadata."""

    number: int
    path: str | None
    schema: StructType
    notes: dict


class CommitLog:
    """An append-only log of numbered commits. Each number is committed at most once."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._known: dict[int, Commit] = {}

    def numbers(self) -> list[int]:
        """Return the commit numbers in ascending order."""
        return files.list_record_numbers(self.spark, f"{self.path}/commits")

    def has(self, number: int) -> bool:
        """Return whether commit ``number`` exists."""
        return files.exists(self.spark, self._record_path(number))

    def commit(self, number: int, data: DataFrame | StructType, **metadata) -> None:
        """Write ``data`` as commit ``number`` unless it exists. A schema gives an empty commit."""
        if self.has(number):
            return
        data_dir, schema = None, data
        if isinstance(data, DataFrame):
            data_dir = f"data/{number}-{uuid.uuid4().hex}"
            schema = data.schema
            data.write.parquet(f"{self.path}/{data_dir}")
        record = {"folder": data_dir, "schema": schema.jsonValue(), "notes": metadata}
        files.write_json(self.spark, self._record_path(number), record)

    def piece(self, number: int) -> Commit:
        """Return commit ``number``. Commits are immutable, so they are safe to cache."""
        if number not in self._known:
            if len(self._known) >= _MAX_CACHED_COMMITS:
                self._known.clear()
            record = files.read_json(self.spark, self._record_path(number))
            path = record["folder"] and f"{self.path}/{record['folder']}"
            schema = StructType.fromJson(record["schema"])
            self._known[number] = Commit(number, path, schema, record["notes"])
        return self._known[number]

    def latest(self) -> Commit:
        """Return the commit with the highest number."""
        return self.piece(max(self.numbers(), default=0))

    def pieces(self) -> list[Commit]:
        """Return all commits in ascending order."""
        return [self.piece(number) for number in self.numbers()]

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the rows of ``commits``, or of all commits by default."""
        commits = self.pieces() if commits is None else commits
        if not commits:
            raise FileNotFoundError(f"Nothing is committed in {self.path}")
        paths = [commit.path for commit in commits if commit.path]
        if not paths:
            return literal_table(self.spark, [], commits[-1].schema)
        return self.spark.read.schema(commits[-1].schema).parquet(*paths)

    def _record_path(self, number: int) -> str:
        return f"{self.path}/commits/{number}.json"


class KeyedTable:
    """A merge-on-read table that supports upserts, stored as a snapshot plus deltas.

    Each upsert writes only the changed rows as a delta. After ``max_deltas`` upserts, the table is
    compacted into a new snapshot, which bounds the cost of a read.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], max_deltas: int = 16
    ) -> None:
        self.key = list(key)
        self._log = CommitLog(spark, path)
        self._max_overlays = max_deltas

    def create(self, data: DataFrame | StructType) -> None:
        """Create the table from a DataFrame, or empty from a schema, unless it already exists."""
        self._log.commit(0, data, snapshot=True)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Atomically upsert full rows and return them as stored. Expects one row per key."""
        active_commits = self._current_pieces()
        number = active_commits[-1].number + 1
        self._log.commit(number, df, snapshot=False)
        if len(active_commits) >= self._max_overlays:
            self._log.commit(number + 1, self.read(), snapshot=True)
        return self._log.read([self._log.piece(number)])

    def read(self) -> DataFrame:
        """Read the current table state. Later upserts do not affect the returned DataFrame."""
        snapshot, *deltas = self._current_pieces()
        base_df = self._log.read([snapshot])
        if not deltas:
            return base_df
        updates_df = self._latest_rows(deltas)
        join_cond = reduce(
            and_, (base_df[name].eqNullSafe(updates_df[name]) for name in self.key)
        )
        return base_df.join(updates_df, join_cond, "left_anti").unionByName(updates_df)

    def _latest_rows(self, deltas: Sequence[Commit]) -> DataFrame:
        if len(deltas) == 1:
            return self._log.read(deltas)
        versions_df = union_all(
            self._log.read([delta]).withColumn("_piece", lit(delta.number))
            for delta in deltas
        )
        # Each key has at most one row per delta, so the window partitions stay small.
        row_num = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("_piece"))
        )
        return (
            versions_df.withColumn("_age", row_num)
            .filter("_age = 1")
            .drop("_piece", "_age")
        )

    def _current_pieces(self) -> list[Commit]:
        """Return the latest snapshot followed by the deltas committed after it."""
        commits: list[Commit] = []
        for number in reversed(self._log.numbers()):
            commits.insert(0, self._log.piece(number))
            if commits[0].notes["snapshot"]:
                return commits
        raise FileNotFoundError(f"There is no table in {self._log.path}")
