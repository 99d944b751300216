WITH {{keys}},
widths AS (
    SELECT 'train' AS split, (SELECT count(*) FROM (DESCRIBE train_transaction))::INT AS payment,
           (SELECT count(*) FROM (DESCRIBE train_identity))::INT AS reading
    UNION ALL
    SELECT 'test', (SELECT count(*) FROM (DESCRIBE test_transaction))::INT,
           (SELECT count(*) FROM (DESCRIBE test_identity))::INT
), joined AS (SELECT split FROM payments LEFT JOIN readings USING (split, TransactionID))
SELECT p.split, count(*) AS n_transactions, payment AS n_transaction_columns,
       (SELECT count(*) FROM readings r WHERE r.split = p.split) AS n_identity,
       reading AS n_identity_columns, count(DISTINCT TransactionID) = count(*) AS key_unique,
       count(*) FILTER (is_matched) AS n_matched,
       (SELECT count(*) FROM joined j WHERE j.split = p.split) AS n_joined,
       payment + reading - 1 AS n_joined_columns
FROM payments p JOIN widths USING (split) GROUP BY p.split, payment, reading
