SELECT DISTINCT V116 + 0 AS threshold, count(*) OVER above AS n_flagged,
       (sum(isFraud) OVER above)::BIGINT AS n_caught,
       n_caught / nullif(sum(isFraud) OVER (), 0) AS true_positive_rate,
       (n_flagged - n_caught) / nullif(sum(1 - isFraud) OVER (), 0) AS false_positive_rate
FROM train_transaction WHERE isfinite(V116)
WINDOW above AS (ORDER BY V116 DESC)
