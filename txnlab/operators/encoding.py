"""Categorical encoding for columns of any cardinality."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    expr,
    isnull,
    nvl,
    spark_partition_id,
    when,
)

from txnlab.functions.sql_text import array_literal, as_column, is_finite_sql, quoted
from txnlab.operators.cells import (
    IS_USABLE_VALUE,
    VALUE_COLUMN_BY_TYPE,
    VALUE_COLUMNS,
    cell_type,
    value_counts,
)
from txnlab.operators.frequencies import top_k_by_count
from txnlab.operators.ordering import add_row_index
from txnlab.operators.tables import require_columns, replace_columns
from txnlab.runtime import materialize, task_count

# A column's mapping is inlined as a plan literal if it fits in MAX_INLINE_BYTES. Larger mappings
# are broadcast while their total size fits in MAX_BROADCAST_BYTES; the rest use a shuffle join.
MAX_INLINE_BYTES = 32 * 1024
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
_BYTES_PER_CODE = 32
# Hot keys of shuffle-joined columns are also inlined. Any other value covers under 1% of the rows.
_MAX_HOT_KEYS = 100
# Target rows per shuffle join task, based on the row count of the data the codes were fitted on.
MAX_TASK_ROWS = 250_000


def fit_ordinal_codes(
    df: DataFrame, columns: Sequence[str], code_missing: bool = True
) -> DataFrame:
    """Return ``value_counts`` with a 0-based ordinal ``code`` for each column's distinct values.

    Numbers sort ascending with NaN last, strings sort by code point, and null sorts after all
    other values. If ``code_missing`` is false, null, NaN and infinities get no code.
    """
    counts = value_counts(df, columns)
    if not code_missing:
        counts = counts.filter(IS_USABLE_VALUE)
    order_by = [asc_nulls_last(name) for name in VALUE_COLUMNS]
    return add_row_index(counts, order_by, ["column_name"], name="code")


class Codebook:
    """A reusable encoder that materializes and sizes a ``value_counts`` table with a ``code``.

    A code is either a number, as produced by ``fit_ordinal_codes``, or an array of numbers.
    """

    def __init__(
        self,
        codes: DataFrame,
        columns: Sequence[str],
        inline_bytes: int = MAX_INLINE_BYTES,
        broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> None:
        self.codes = materialize(codes)
        self.columns = list(columns)
        self._code_type = codes.schema["code"].dataType.simpleString()
        length_sql = "size(code)" if self._code_type.startswith("array") else "0"
        size = expr(
            f"sum({_BYTES_PER_CODE} + 8 * {length_sql} + nvl(octet_length(text_value), 0))"
        )
        stats = self.codes.groupBy("column_name").agg(size, F.sum("n")).collect()
        sizes = {name: n_bytes for name, n_bytes, _ in stats}
        self._n_rows = max((n_rows for *_, n_rows in stats), default=0)
        self._inline = [name for name in columns if sizes.get(name, 0) <= inline_bytes]
        join_cols = sorted(
            (name for name in columns if name not in self._inline), key=sizes.get
        )
        totals = accumulate(sizes[name] for name in join_cols)
        self._shuffled = [
            name for name, total in zip(join_cols, totals) if total > broadcast_bytes
        ]
        entries = self._codes_of(self._inline)
        if self._shuffled:
            hot_entries = top_k_by_count(self._codes_of(self._shuffled), _MAX_HOT_KEYS)
            entries = entries.unionByName(hot_entries.drop("rank_no"))
        self._entries: dict[str, list[Row]] = defaultdict(list)
        # Map lookup is a linear scan, so put the most frequent values first.
        for entry in sorted(
            entries.collect(), key=lambda entry: (-entry.n, entry.code)
        ):
            self._entries[entry.column_name].append(entry)

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace categorical values with their codes. Unmapped values become null."""
        require_columns(df, self.columns)
        types = {field.name: cell_type(field.dataType) for field in df.schema}
        lookups = {name: self._lookup(name, types[name]) for name in self._inline}
        join_cols = [name for name in self.columns if name not in lookups]
        if not join_cols:
            return replace_columns(df, lookups)
        # Pack the other columns into a struct so joins copy them as bytes, not field by field.
        passthrough_sql = ", ".join(
            quoted(name) for name in df.columns if name not in join_cols
        )
        packed = df.selectExpr(
            f"struct({passthrough_sql}) AS _row", *map(quoted, join_cols)
        )
        # Codes can be much larger than their values, so shuffle before broadcast joins widen rows.
        for name in sorted(join_cols, key=lambda name: name not in self._shuffled):
            packed = self._join(packed, name, types[name])
        joined = packed.selectExpr(
            *(
                quoted(name) if name in join_cols else f"_row.{quoted(name)}"
                for name in df.columns
            )
        )
        return replace_columns(joined, lookups)

    def _codes_of(self, columns: Sequence[str]) -> DataFrame:
        return self.codes.filter(col("column_name").isin(list(columns)))

    def _lookup(self, column: str, sql_type: str) -> str:
        """Build SQL that looks up a code in the column's inlined mapping, or null if absent."""
        value_column = VALUE_COLUMN_BY_TYPE[sql_type]
        pairs = [(entry[value_column], entry.code) for entry in self._entries[column]]
        null_code = array_literal(
            (code for value, code in pairs if value is None), self._code_type
        )
        values = array_literal(
            (value for value, _ in pairs if value is not None), sql_type
        )
        codes = array_literal(
            (code for value, code in pairs if value is not None), self._code_type
        )
        code = f"try_element_at(map_from_arrays({values}, {codes}), {sql_type}({quoted(column)}))"
        return f"if({quoted(column)} IS NULL, get({null_code}, 0), {code})"

    def _join(self, df: DataFrame, column: str, sql_type: str) -> DataFrame:
        value_column = VALUE_COLUMN_BY_TYPE[sql_type]
        codes = self._codes_of([column]).selectExpr(
            f"{value_column} AS _value", "code AS _code"
        )
        value = as_column(column).cast(sql_type)
        condition = value.eqNullSafe(col("_value"))
        code = col("_code")
        if column in self._shuffled:
            # Hot keys use the inline lookup, so their rows can be spread over tasks to avoid skew.
            hot_code = expr(self._lookup(column, sql_type))
            partition_key = when(hot_code.isNull(), F.hash(value)).otherwise(
                spark_partition_id()
            )
            df = df.withColumn("_route", partition_key)
            codes = codes.withColumn("_code_route", F.hash("_value"))
            df = self._in_tasks(df, "_route")
            codes = self._in_tasks(codes, "_code_route")
            # Unlike eqNullSafe, this is not an equi-join key, so Spark keeps partitioning by _route.
            values_equal = nvl(
                value == col("_value"), value.isNull() & isnull("_value")
            )
            condition = (col("_route") == col("_code_route")) & values_equal
            code = coalesce(code, hot_code)
            # A shuffle hash join built on the codes avoids sorting the much wider input rows.
            codes = codes.hint("shuffle_hash")
        else:
            codes = broadcast(codes)
        joined = df.join(codes, condition, "left")
        return joined.withColumn(column, code).drop(
            "_value", "_code", "_route", "_code_route"
        )

    def _in_tasks(self, df: DataFrame, partition_col: str) -> DataFrame:
        """Repartition a join input if it needs more than the session's shuffle partitions."""
        spark = df.sparkSession
        if self._n_rows <= MAX_TASK_ROWS * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        ):
            return df
        return df.repartition(
            task_count(spark, self._n_rows, MAX_TASK_ROWS), partition_col
        )


def feature_array(columns: Sequence[str]) -> Column:
    """Numeric columns as one ``array<double>``, with null for NaN and infinities."""
    elements = (
        f"if({is_finite_sql(name)}, double({name}), NULL)"
        for name in map(quoted, columns)
    )
    return expr(f"array({', '.join(elements)})")
