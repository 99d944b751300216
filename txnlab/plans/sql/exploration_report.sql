WITH {{profile}}, {{keys}}
SELECT split || '_rows' AS metric, count(*)::DOUBLE AS figure FROM payments GROUP BY split
UNION ALL SELECT split || '_matched', count(*) FILTER (is_matched) FROM payments GROUP BY split
UNION ALL SELECT split || '_joined', max(n_rows) FROM profile GROUP BY split
UNION ALL SELECT split || '_constant', count(*) FILTER (n_distinct <= 1) FROM profile GROUP BY split
UNION ALL SELECT 'fraud_rate', avg(isFraud) FROM train_transaction
UNION ALL SELECT 'amount_mean', avg(TransactionAmt) FROM train_transaction WHERE isfinite(TransactionAmt)
UNION ALL SELECT 'purchaser_only', count(*) FROM (
    SELECT P_emaildomain FROM train_transaction EXCEPT SELECT R_emaildomain FROM train_transaction)
UNION ALL SELECT 'recipient_only', count(*) FROM (
    SELECT R_emaildomain FROM train_transaction EXCEPT SELECT P_emaildomain FROM train_transaction)
UNION ALL SELECT 'gap_days', ((SELECT min(TransactionDT) FROM test_transaction) - max(TransactionDT)) / 86400
FROM train_transaction
