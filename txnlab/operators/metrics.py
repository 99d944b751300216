"""ROC curves, AUC and score aggregation across models.

AUC is the fraction of (fraud, non-fraud) pairs in which the fraud row scores higher, with ties
counting as half. It is null if either class is missing. Null, NaN and infinite scores are excluded.
Pairs are never materialized: AUC is computed from cumulative class counts per distinct score.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, when

from txnlab.functions.numeric import is_finite
from txnlab.functions.sql_text import as_column, quoted
from txnlab.operators.cells import (
    fill_missing_column_stats,
    num_value,
    numeric_order,
    value_counts,
)
from txnlab.operators.folds import FOLD_COLUMN
from txnlab.operators.ordering import (
    RANGE_BUCKET,
    Order,
    assign_range_buckets,
    add_running_totals,
    sum_preceding_buckets,
)
from txnlab.operators.sketches import estimate_quantiles
from txnlab.operators.tables import union_all
from txnlab.runtime import literal_table, task_count

# Keys and scores compress well, so partitions sized by shuffle bytes hold too many rows to sort.
MAX_TASK_SCORES = 1_000_000


def class_counts(
    df: DataFrame, score_col: str, label_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_fraud`` and ``n_other`` per group and distinct finite ``score``."""
    return (
        df.filter(is_finite(score_col))
        .groupBy(*group_cols, as_column(score_col).alias("score"))
        .agg(
            expr(f"count_if({quoted(label_col)} = 1) AS n_fraud"),
            expr(f"count_if({quoted(label_col)} != 1) AS n_other"),
        )
    )


def auc_from_counts(
    counts: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Compute ``n_fraud``, ``n_other`` and ``auc`` per group from class counts per distinct score.

    Pairs within a score bucket are counted in that bucket's task. A fraud row also outranks all
    non-fraud rows in lower buckets, so cross-bucket pairs need only the bucket totals.
    """
    running_window = (
        Window.partitionBy(*group_cols, RANGE_BUCKET)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    negatives_below = F.sum("n_other").over(running_window) - col("n_other") / 2
    # Referencing both counts lets the bucket boundary query reuse the main query's shuffle.
    score = when(col("n_fraud") + col("n_other") > 0, as_column(order_by[0]))
    bucket_stats = (
        assign_range_buckets(counts, score, group_cols)
        .withColumn("wins", col("n_fraud") * negatives_below)
        .groupBy(*group_cols, RANGE_BUCKET)
        .agg(*(F.sum(name).alias(name) for name in ("n_fraud", "n_other", "wins")))
    )
    return auc_from_buckets(bucket_stats, group_cols)


def auc_from_buckets(bucket_stats: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Reduce within-bucket ``n_fraud``, ``n_other`` and ``wins`` to the ``auc_from_counts`` result."""
    bucket_stats = bucket_stats.withColumn(
        "lower", sum_preceding_buckets("n_other", group_cols).cast("double")
    )
    n_pairs_sql = "double(sum(n_fraud)) * sum(n_other)"
    return bucket_stats.groupBy(*group_cols).agg(
        expr("coalesce(sum(n_fraud), 0) AS n_fraud"),
        expr("coalesce(sum(n_other), 0) AS n_other"),
        expr(f"try_divide(sum(wins + n_fraud * lower), {n_pairs_sql}) AS auc"),
    )


def auc(
    df: DataFrame, score_col: str, label_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ``auc``, with ``n_fraud`` and ``n_other``, overall or per group."""
    return auc_from_counts(
        class_counts(df, score_col, label_col, group_cols), group_cols, [col("score")]
    )


def column_aucs(df: DataFrame, columns: Sequence[str], label_col: str) -> DataFrame:
    """Compute the exact ``auc`` of each numeric column, using its values as scores."""
    counts = value_counts(df, columns, flag=label_col).filter(is_finite(num_value()))
    label_counts = counts.selectExpr(
        "*", "n_flagged AS n_fraud", "n - n_flagged AS n_other"
    )
    stats = auc_from_counts(label_counts, ["column_name"], numeric_order())
    return fill_missing_column_stats(stats, columns, zero=["n_fraud", "n_other"])


def estimate_column_aucs(
    df: DataFrame, columns: Sequence[str], label_col: str, max_error: float = 0.004
) -> DataFrame:
    """Approximate ``column_aucs`` within ``max_error`` in one pass that shuffles only sketches.

    Each class is summarized by evenly spaced quantiles of its scores. The error in its CDF is at
    most half a quantile step plus the sketch's rank error, at any score and regardless of ties.
    The AUC error is bounded by the sum of the CDF errors of both classes.
    """
    n_quantiles = math.ceil(2 / max_error)
    probabilities = [(i + 0.5) / n_quantiles for i in range(n_quantiles)]
    quantiles = estimate_quantiles(
        df, columns, probabilities, rank_error=max_error / 4, by=[label_col]
    )
    is_fraud = f"{quoted(label_col)} = 1"
    class_stats = quantiles.groupBy("column_name").agg(
        expr(f"sum(if({is_fraud}, n, 0)) AS n_fraud"),
        expr(f"sum(if({is_fraud}, 0, n)) AS n_other"),
        expr(f"max(if({is_fraud}, quantiles, NULL)) AS fraud"),
        expr(f"max(if({is_fraud}, NULL, quantiles)) AS other"),
    )
    concordance_sql = (
        "array_size(filter(other, o -> o < f)) + array_size(filter(other, o -> o <= f))"
    )
    auc_sql = f"aggregate(fraud, 0D, (total, f) -> total + {concordance_sql}) / {2 * n_quantiles * n_quantiles}"
    stats = class_stats.selectExpr(
        "column_name", "n_fraud", "n_other", f"{auc_sql} AS auc"
    )
    return fill_missing_column_stats(stats, columns, zero=["n_fraud", "n_other"])


def roc_points(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Compute one ROC point per distinct score, flagging rows at or above that ``threshold``."""
    counts = class_counts(df, score_col, label_col)
    return add_running_totals(
        counts, [-col("score")], ["n_fraud", "n_other"]
    ).selectExpr(
        "score AS threshold",
        "running_n_fraud + running_n_other AS n_flagged",
        "running_n_fraud AS n_caught",
        "try_divide(running_n_fraud, total_n_fraud) AS true_positive_rate",
        "try_divide(running_n_other, total_n_other) AS false_positive_rate",
    )


def out_of_fold_scores(
    df: DataFrame, scores_by_fold: Mapping[int, DataFrame], key: str
) -> DataFrame:
    """Join each row to the ``score`` from its validation fold, dropping rows without a match."""
    scores = union_all(
        table.select(key, lit(fold).alias(FOLD_COLUMN), "score")
        for fold, table in scores_by_fold.items()
    )
    n_partitions = task_count(
        df.sparkSession, df.count() * len(scores_by_fold), MAX_TASK_SCORES
    )
    join_keys = [key, FOLD_COLUMN]
    return df.repartition(n_partitions, *join_keys).join(
        scores.repartition(n_partitions, *join_keys), join_keys
    )


def mean_scores(keys: DataFrame, scores: Iterable[DataFrame], key: str) -> DataFrame:
    """Return the mean ``score`` and score count ``n_scores`` for each key in ``keys``."""
    requested_keys = keys.select(key, lit(True).alias("_wanted"))
    combined = union_all(
        [requested_keys, *(table.select(key, "score") for table in scores)]
    )
    means = combined.groupBy(key).agg(
        expr("int(count(score)) AS n_scores"),
        expr("avg(score) AS score"),
        expr("bool_or(_wanted) AS _wanted"),
    )
    return means.filter("_wanted").drop("_wanted")


def fold_summary(scores: DataFrame, label_col: str, n_folds: int) -> DataFrame:
    """Return ``n`` and ``auc`` per ``measure``: each fold, their ``mean`` and all folds ``pooled``.

    Each row of ``scores`` has one ``score`` and its validation ``fold``. The mean AUC excludes
    folds that are missing a class.
    """
    exploded = scores.selectExpr(
        "score",
        quoted(label_col),
        f"explode(array(concat('fold_', {FOLD_COLUMN}), 'pooled')) AS measure",
    )
    aucs = auc(exploded, "score", label_col, ["measure"]).selectExpr(
        "explode(if(measure = 'pooled', array(measure), array(measure, 'mean'))) AS measure",
        "n_fraud + n_other AS n",
        "auc",
    )
    measures = [*(f"fold_{fold}" for fold in range(1, n_folds + 1)), "mean", "pooled"]
    default_rows = literal_table(
        scores.sparkSession,
        [(measure, 0, None) for measure in measures],
        "measure string, n bigint, auc double",
    )
    return (
        aucs.unionByName(default_rows)
        .groupBy("measure")
        .agg(F.sum("n").alias("n"), avg("auc").alias("auc"))
    )
