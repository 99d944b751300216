WITH {{keys}}
SELECT split, floor(TransactionDT / 86400)::BIGINT AS day_no, count(*) AS n,
       count(DISTINCT card1) AS n_cards, count(*) FILTER (is_matched) AS n_matched,
       avg(TransactionAmt) FILTER (isfinite(TransactionAmt)) AS amount_mean, avg(isFraud) AS fraud_rate
FROM payments GROUP BY ALL
