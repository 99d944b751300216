WITH points AS (
    SELECT 'log' AS series, 70 AS bins, ln(1 + TransactionAmt) AS x, isFraud AS label
    FROM train_transaction WHERE isfinite(TransactionAmt) AND TransactionAmt > -1
), {{histogram}}
SELECT bin_no, lo, hi, n, n_fraud, n_fraud / nullif(n, 0) AS fraud_rate FROM histogram
