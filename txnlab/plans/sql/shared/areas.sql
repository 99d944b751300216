-- The AUC of points(series, x, label), by the rank-sum formula.
areas AS (
    SELECT series, count(x) FILTER (label = 1) AS n_fraud, count(x) FILTER (label = 0) AS n_other,
           (sum(mid_rank) FILTER (label = 1 AND x IS NOT NULL) - n_fraud * (n_fraud + 1) / 2)
               / nullif(n_fraud * n_other, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY series ORDER BY x NULLS LAST)
                  + (count(*) OVER (PARTITION BY series, x) - 1) / 2 AS mid_rank
        FROM (SELECT series, label, if(isfinite(x), x, NULL) AS x FROM points)
    )
    GROUP BY series
)
