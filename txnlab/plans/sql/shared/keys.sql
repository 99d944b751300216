payments AS (
    SELECT 'train' AS split, TransactionID IN (SELECT TransactionID FROM train_identity) AS is_matched, *
    FROM train_transaction
    UNION ALL BY NAME
    SELECT 'test' AS split, TransactionID IN (SELECT TransactionID FROM test_identity) AS is_matched, *
    FROM test_transaction
), readings AS (
    SELECT 'train' AS split, * FROM train_identity UNION ALL SELECT 'test', * FROM test_identity
)
