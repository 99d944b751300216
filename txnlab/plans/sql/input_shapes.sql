SELECT 'train_transaction' AS table_name, count(*) AS n_rows,
       (SELECT count(*) FROM (DESCRIBE train_transaction))::INT AS n_columns FROM train_transaction
UNION ALL SELECT 'train_identity', count(*),
       (SELECT count(*) FROM (DESCRIBE train_identity))::INT FROM train_identity
UNION ALL SELECT 'test_transaction', count(*),
       (SELECT count(*) FROM (DESCRIBE test_transaction))::INT FROM test_transaction
UNION ALL SELECT 'test_identity', count(*),
       (SELECT count(*) FROM (DESCRIBE test_identity))::INT FROM test_identity
