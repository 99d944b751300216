WITH versions AS (
    SELECT 'train_transaction' AS table_name, TransactionID, n
    FROM (SELECT *, count(*) AS n FROM train_transaction GROUP BY ALL)
    UNION ALL SELECT 'train_identity', TransactionID, n
    FROM (SELECT *, count(*) AS n FROM train_identity GROUP BY ALL)
    UNION ALL SELECT 'test_transaction', TransactionID, n
    FROM (SELECT *, count(*) AS n FROM test_transaction GROUP BY ALL)
    UNION ALL SELECT 'test_identity', TransactionID, n
    FROM (SELECT *, count(*) AS n FROM test_identity GROUP BY ALL)
)
SELECT table_name, sum(n)::BIGINT AS n_rows, count(*) AS n_keys,
       count(*) FILTER (n > 1) AS n_repeated_keys,
       count(*) FILTER (n_versions > 1) AS n_conflicting_keys, max(n) = 1 AS is_unique
FROM (SELECT table_name, sum(n) AS n, count(*) AS n_versions FROM versions GROUP BY table_name, TransactionID)
GROUP BY table_name
