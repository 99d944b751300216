"""Read, validate and join the four input tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from txnlab.operators.joins import (
    left_join_details,
    bloom_left_join,
    left_join_column_groups,
)
from txnlab.operators.tables import (
    normalize_column_names,
    require_columns,
    union_with_source,
    union_all,
)
from txnlab.runtime import Result, map_concurrently, spread, materialize_to_parquet
from txnlab.schema import INPUT_TABLES, KEY, LABEL, REQUIRED_COLUMNS, SPLITS
from txnlab.sources.csv_files import read_payment_csv
from txnlab.sources.parquet import has_table, read_table, read_tables


@dataclass(frozen=True)
class Payments:
    """The transaction and identity tables, keyed by split."""

    transactions: Mapping[str, DataFrame]
    identity: Mapping[str, DataFrame]
    stored_join: Mapping[str, DataFrame] | None = None

    @classmethod
    def of(
        cls, tables: Mapping[str, DataFrame], splits: Sequence[str] = SPLITS
    ) -> Payments:
        """Build from ``<split>_transaction`` and ``<split>_identity``, normalizing column names."""
        for name, df in tables.items():
            require_columns(df, REQUIRED_COLUMNS[name], f"The input {name}")
        return cls(
            {split: tables[f"{split}_transaction"] for split in splits},
            {
                split: normalize_column_names(tables[f"{split}_identity"])
                for split in splits
            },
        )

    @classmethod
    def read(
        cls, spark: SparkSession, inputs: Inputs, splits: Sequence[str] = SPLITS
    ) -> Payments:
        """Read from a directory of Parquet tables, or reuse ``inputs`` if already loaded."""
        if isinstance(inputs, Payments):
            fields = inputs.transactions, inputs.identity, inputs.stored_join
            return cls(
                *(
                    field and {split: field[split] for split in splits}
                    for field in fields
                )
            )
        names = [name for name in INPUT_TABLES if name.partition("_")[0] in splits]
        return cls.of(read_tables(spark, inputs, names), splits)

    def spread(self) -> Payments:
        """Repartition the transactions as needed to process all columns; see ``runtime.spread``."""
        return replace(self, transactions=_repartition_tables(self.transactions))

    @cached_property
    def joined(self) -> dict[str, DataFrame]:
        """Transactions left-joined to identity per split: one row per match, one if unmatched."""
        if self.stored_join:
            return dict(self.stored_join)
        return self._by_split(
            lambda split: left_join_details(
                self.transactions[split], self.identity[split], KEY
            )
        )

    def joined_wide(self) -> dict[str, DataFrame]:
        """Return ``joined`` optimized for reading most columns; see ``bloom_left_join``."""
        if self.stored_join:
            return dict(self.stored_join)
        return self._by_split(
            lambda split: bloom_left_join(
                self.transactions[split], self.identity[split], KEY
            )
        )

    def joined_sides(self) -> dict[str, Sequence[DataFrame]]:
        """Return ``joined`` as one DataFrame per column group; see ``left_join_column_groups``."""
        if self.stored_join:
            return {split: [df] for split, df in self.stored_join.items()}
        return self._by_split(
            lambda split: left_join_column_groups(
                self.transactions[split], self.identity[split], KEY
            )
        )

    def joined_once(self, columns: Sequence[str]) -> Payments:
        """Return a copy with ``joined`` materialized for reuse across jobs.

        The join keeps all identity columns, but only the key and ``columns`` from the transactions.
        """

        def materialize_join(split: str) -> DataFrame:
            df = self.transactions[split]
            pruned_df = df.select(
                KEY, *(name for name in columns if name in df.columns)
            )
            return materialize_to_parquet(
                left_join_details(pruned_df, self.identity[split], KEY), "joined"
            )

        return replace(self, stored_join=self._by_split(materialize_join))

    def _by_split(self, build: Callable[[str], Result]) -> dict[str, Result]:
        spark = next(iter(self.transactions.values())).sparkSession
        return map_concurrently(spark, build, self.transactions)


# A job's input: a directory of tables, or already loaded tables shared with other jobs.
Inputs = str | Payments


def read_csv_inputs(spark: SparkSession, csv_dir: str) -> dict[str, DataFrame]:
    """Read each input from ``<name>.csv``. Raise on a missing file or key, time or label column."""
    return map_concurrently(
        spark,
        lambda name: read_payment_csv(spark, csv_dir, name, REQUIRED_COLUMNS[name]),
        INPUT_TABLES,
    )


def validate_inputs(tables: Mapping[str, DataFrame]) -> None:
    """Raise on a null key, time or label, a label other than 0 or 1, or a duplicate transaction."""

    def find_violations(name: str) -> list[str]:
        rules = {
            f"an empty {column}": f"count_if({column} IS NULL)"
            for column in REQUIRED_COLUMNS[name]
        }
        if LABEL in REQUIRED_COLUMNS[name]:
            is_invalid = f"{LABEL} IS NOT NULL AND nvl(try_cast({LABEL} AS double), -1) NOT IN (0, 1)"
            rules[f"an {LABEL} other than 0 or 1"] = f"count_if({is_invalid})"
        if name.endswith("_transaction"):
            rules[f"a repeated {KEY}"] = f"count({KEY}) - count(DISTINCT {KEY})"
        counts = tables[name].agg(*map(expr, rules.values())).first()
        return [
            f"{name} has {n} rows with {violation}"
            for violation, n in zip(rules, counts)
            if n
        ]

    spark = next(iter(tables.values())).sparkSession
    if violations := sum(map_concurrently(spark, find_violations, tables).values(), []):
        raise ValueError(f"The inputs are unusable: {'; '.join(violations)}")


def read_input(spark: SparkSession, inputs: Inputs, name: str) -> DataFrame:
    """Read one of the four input tables by name."""
    if not isinstance(inputs, Payments):
        return read_table(spark, inputs, name)
    split, _, kind = name.partition("_")
    return (inputs.identity if kind == "identity" else inputs.transactions)[split]


def read_train(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read the labelled training transactions."""
    return read_input(spark, inputs, "train_transaction")


def read_by_split(
    spark: SparkSession, inputs: Inputs, kind: str
) -> dict[str, DataFrame]:
    """Read each split's ``transaction`` or ``identity`` table, with normalized column names."""
    return map_concurrently(
        spark,
        lambda split: normalize_column_names(
            read_input(spark, inputs, f"{split}_{kind}")
        ),
        SPLITS,
    )


def has_enriched_table(
    spark: SparkSession, inputs: Inputs, split: str = SPLITS[0]
) -> bool:
    """Return whether ``inputs`` is a directory of pre-joined tables instead of the four inputs."""
    if isinstance(inputs, Payments):
        return False
    return has_table(spark, inputs, split) and not has_table(
        spark, inputs, INPUT_TABLES[0]
    )


def read_joined(
    spark: SparkSession,
    inputs: Inputs,
    splits: Sequence[str] = SPLITS,
    all_columns: bool = False,
) -> dict[str, DataFrame]:
    """Read each split's joined table. Set ``all_columns`` to optimize for reading most columns.

    The directory holds either the input tables or the output of ``build_enriched_tables``,
    which lets downstream jobs skip the join.
    """
    if has_enriched_table(spark, inputs, splits[0]):
        enriched = read_tables(spark, inputs, splits)
        return _repartition_tables(enriched) if all_columns else enriched
    payments = Payments.read(spark, inputs, splits)
    return payments.spread().joined_wide() if all_columns else payments.joined


def read_joined_column_groups(
    spark: SparkSession, inputs: Inputs, splits: Sequence[str] = SPLITS
) -> dict[str, Sequence[DataFrame]]:
    """Read each split's joined table as one DataFrame per column group."""
    if has_enriched_table(spark, inputs, splits[0]):
        joined = read_joined(spark, inputs, splits, all_columns=True)
        return {split: [df] for split, df in joined.items()}
    return Payments.read(spark, inputs, splits).spread().joined_sides()


def read_joined_train(
    spark: SparkSession, inputs: Inputs, all_columns: bool = False
) -> DataFrame:
    """Read the joined table of the training split."""
    return read_joined(spark, inputs, ["train"], all_columns)["train"]


def report_per_split(
    tables: Mapping[str, DataFrame], report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run ``report`` on each split's table and union the results with a ``split`` column."""
    return union_with_source(_map_tables(tables, report), "split")


def report_per_joined_column(
    spark: SparkSession,
    inputs: Inputs,
    report: Callable[[DataFrame], DataFrame],
    column_selector: Callable[[DataFrame], Sequence[str]] = lambda df: df.columns,
) -> DataFrame:
    """Like ``report_per_split`` on the joined tables; ``report`` must treat columns independently.

    Full joined rows are never built. ``column_selector`` returns the columns the report covers.
    """
    if has_enriched_table(spark, inputs):
        return report_per_split(read_joined(spark, inputs, all_columns=True), report)
    column_groups = Payments.read(spark, inputs).spread().joined_sides()

    def report_column_groups(split: str) -> DataFrame:
        selected_groups = [
            df for df in column_groups[split] if column_selector(df)
        ] or column_groups[split]
        return union_all(map_concurrently(spark, report, selected_groups).values())

    return union_with_source(
        map_concurrently(spark, report_column_groups, column_groups), "split"
    )


def _repartition_tables(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return _map_tables(tables, lambda df: spread(df, KEY))


def _map_tables(
    tables: Mapping[str, DataFrame], transform: Callable[[DataFrame], DataFrame]
) -> dict[str, DataFrame]:
    spark = next(iter(tables.values())).sparkSession
    return map_concurrently(spark, lambda name: transform(tables[name]), tables)
