WITH {{joined}},
points AS (
    SELECT 'train' AS series, 10 AS bins, TransactionDT::DOUBLE AS x, isFraud AS label FROM train_joined
    UNION ALL SELECT 'test', 10, TransactionDT, NULL FROM test_joined
), {{histogram}}
SELECT series AS split, bin_no, lo, hi, n FROM histogram
