"""Frequency tables, top-k values and set differences between columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    create_map,
    desc,
    lit,
    posexplode,
    when,
)

from txnlab.functions.sql_text import as_column
from txnlab.operators.cells import IS_NULL_VALUE, VALUE_COLUMNS, value_counts
from txnlab.operators.ordering import top_k
from txnlab.operators.tables import union_with_source


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a column, including null."""
    return df.select(as_column(column)).distinct()


def frequency_table(df: DataFrame, column: str) -> DataFrame:
    """Return the row count ``n`` for each distinct value of a column, including null."""
    return df.groupBy(as_column(column)).agg(count("*").alias("n"))


def value_proportions(df: DataFrame, column: str) -> DataFrame:
    """Return ``frequency_table`` with each value's ``proportion`` of all rows."""
    counts = frequency_table(df, column)
    return counts.withColumn("proportion", col("n") / counts.agg(F.sum("n")).scalar())


def top_k_by_count(
    counts: DataFrame, k: int, group_cols: Sequence[str] = ("column_name",)
) -> DataFrame:
    """Return the top ``k`` rows of ``value_counts`` by ``n`` in each group, with ``rank_no``.

    Ties are broken by ascending value, with null first and NaN last.
    """
    return top_k(counts, [desc("n"), *VALUE_COLUMNS], k, group_cols)


def top_value_shares(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Return each column's top ``limits[column]`` values and their proportions, including null."""
    counts = value_counts(df, list(limits))
    n_rows = counts.agg(F.sum("n") / len(limits)).scalar()
    ranked = top_k_by_count(counts, max(limits.values()))
    limit_map = create_map(*(lit(item) for entry in limits.items() for item in entry))
    top_values = ranked.filter(col("rank_no") <= limit_map[col("column_name")])
    return top_values.withColumn("proportion", col("n") / n_rows)


def top_values_by_population(
    df: DataFrame,
    columns: Sequence[str],
    label_col: str,
    k_all: int = 20,
    k_fraud: int = 10,
) -> DataFrame:
    """Return each column's most frequent non-null values for two populations in a single pass.

    ``population`` is ``all`` for every row and ``fraud`` for the rows labelled 1.
    """
    counts = value_counts(df, columns, flag=label_col).filter(f"NOT {IS_NULL_VALUE}")
    population_counts = counts.selectExpr(
        "column_name",
        *VALUE_COLUMNS,
        "stack(2, 'all', n, 'fraud', n_flagged) AS (population, n)",
    ).filter("n > 0")
    ranked = top_k_by_count(
        population_counts, max(k_all, k_fraud), ["column_name", "population"]
    )
    return ranked.filter(f"rank_no <= if(population = 'all', {k_all}, {k_fraud})")


def counts_by_class(df: DataFrame, columns: Sequence[str], label_col: str) -> DataFrame:
    """Return ``value_counts`` for each class in ``label_col``, excluding null values."""
    return value_counts(df, columns, by=[label_col]).filter(f"NOT {IS_NULL_VALUE}")


def values_with_suffix(df: DataFrame, columns: Sequence[str], suffix: str) -> DataFrame:
    """Return each distinct ``value`` ending with the literal ``suffix``, per ``column_name``."""
    matches = {
        name: df.filter(as_column(name).endswith(suffix)).select(
            as_column(name).alias("value")
        )
        for name in columns
    }
    return union_with_source(matches, "column_name").distinct()


def symmetric_difference(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Return each ``value`` found in exactly one of two columns, with ``only_in`` naming which.

    Null is treated as a regular value. Both directions are computed in one scan and one shuffle.
    """
    exploded = posexplode(array(as_column(left_col), as_column(right_col))).alias(
        "side", "value"
    )
    membership = (
        df.select(exploded)
        .groupBy("value")
        .agg(F.min("side").alias("lo"), F.max("side").alias("hi"))
    )
    only_in = when(col("lo") == 0, left_col).otherwise(right_col)
    return membership.filter("lo = hi").select("value", only_in.alias("only_in"))


def value_difference(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Return each distinct ``value`` in ``left_col`` that does not appear in ``right_col``."""
    return (
        symmetric_difference(df, left_col, right_col)
        .filter(col("only_in") == left_col)
        .select("value")
    )
