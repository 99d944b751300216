"""DataFrame helpers to select, rename and replace columns, and to compare and union tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_first, desc_nulls_first, lit
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType

from txnlab.functions.sql_text import as_column, is_infinite_sql, quoted
from txnlab.runtime import literal_table


def columns_containing(df: DataFrame, substring: str) -> list[str]:
    """Return the column names containing ``substring`` (case-sensitive), in schema order."""
    return [name for name in df.columns if substring in name]


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of columns with any of the given types, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def float_columns(df: DataFrame) -> list[str]:
    """Return the names of floating-point columns, which can hold NaN and infinities."""
    return columns_of_type(df, FloatType, DoubleType)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of numeric columns not in ``exclude``, in schema order."""
    return [name for name in columns_of_type(df, NumericType) if name not in exclude]


def require_columns(
    df: DataFrame, columns: Iterable[str], table_label: str = "The table"
) -> None:
    """Raise ``ValueError`` listing any ``columns`` missing from ``df``."""
    existing = set(df.columns)
    missing = [name for name in columns if name not in existing]
    if missing:
        raise ValueError(f"{table_label} lacks the columns: {', '.join(missing)}")


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in the given order."""
    require_columns(df, columns)
    return df.selectExpr(*map(quoted, columns))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop ``columns``. Unlike ``DataFrame.drop``, raise if a column does not exist."""
    require_columns(df, columns)
    return df.drop(*columns)


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in ``subset`` (default: all columns). Unlike ``dropna``, keep NaN."""
    predicates = (
        f"{quoted(name)} IS NOT NULL"
        for name in (df.columns if subset is None else subset)
    )
    return df.filter(" AND ".join(predicates) or "true")


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns with SQL expressions in a single projection, preserving column order."""
    require_columns(df, expressions)
    return df.selectExpr(
        *(
            (
                f"{expressions[name]} AS {quoted(name)}"
                if name in expressions
                else quoted(name)
            )
            for name in df.columns
        )
    )


def replace_infinities_with_null(df: DataFrame) -> DataFrame:
    """Replace +/-infinity with null in every floating-point column. NaN is preserved."""
    column_refs = {name: quoted(name) for name in float_columns(df)}
    return replace_columns(
        df,
        {
            name: f"if({is_infinite_sql(ref)}, NULL, {ref})"
            for name, ref in column_refs.items()
        },
    )


def normalize_column_name(name: str, prefix: str = "id") -> str:
    """Replace hyphens with underscores if ``name`` starts with ``prefix``, as in ``id-01``."""
    return name.replace("-", "_") if name.startswith(prefix) else name


def normalize_column_names(df: DataFrame, prefix: str = "id") -> DataFrame:
    """Apply ``normalize_column_name`` to every column; raise if the resulting names collide."""
    names = [normalize_column_name(name, prefix) for name in df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(f"Several columns would be named: {', '.join(duplicates)}")
    return df if names == df.columns else df.toDF(*names)


def compare_column_names(
    spark: SparkSession, columns_by_table: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Compare column names across tables: ``column_name``, ``in_<table>``..., ``n_common``."""
    column_sets = [set(columns) for columns in columns_by_table.values()]
    n_common = len(set.intersection(*column_sets))
    rows = [
        (name, *(name in columns for columns in column_sets), n_common)
        for name in sorted(set.union(*column_sets))
    ]
    flags_ddl = ", ".join(
        f"{quoted('in_' + table)} boolean" for table in columns_by_table
    )
    return literal_table(spark, rows, f"column_name string, {flags_ddl}, n_common int")


def sort_rows(df: DataFrame, by: Sequence[str], descending: bool = False) -> DataFrame:
    """Sort rows globally, with nulls first in either direction."""
    direction = desc_nulls_first if descending else asc_nulls_first
    return df.orderBy(*(direction(as_column(name)) for name in by))


def head(df: DataFrame, by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows ordered by ``by``. A per-partition top-N avoids a shuffle."""
    return sort_rows(df, by).limit(n)


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_columns``."""
    return df.selectExpr("count(*) AS n_rows", f"{len(df.columns)} AS n_columns")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union DataFrames, prepending ``source_column`` to identify each row's source."""
    return union_all(
        df.select(lit(name).alias(source_column), "*") for name, df in dfs.items()
    )
