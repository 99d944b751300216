{{lines}},
declared AS (
    SELECT 'train_transaction' AS feed, row_number() OVER () AS place, * FROM (DESCRIBE train_transaction)
    UNION ALL SELECT 'test_transaction', row_number() OVER (), * FROM (DESCRIBE test_transaction)
    UNION ALL SELECT 'train_identity', row_number() OVER (), * FROM (DESCRIBE train_identity)
    UNION ALL SELECT 'test_identity', row_number() OVER (), * FROM (DESCRIBE test_identity)
), misfits AS (
    SELECT line_id FROM fields JOIN declared USING (feed, place)
    WHERE CASE WHEN field = '' THEN column_name IN ('TransactionID', 'TransactionDT', 'isFraud')
               WHEN column_type = 'BIGINT' THEN NOT is_bigint
               WHEN column_type = 'INTEGER' THEN NOT is_bigint OR try_cast(field AS INT) IS NULL
               WHEN column_type = 'DOUBLE' THEN NOT is_double END
), good_records AS (
    SELECT line_id, feed, [nullif(f, '') FOR f IN fields] AS f
    FROM lines JOIN (SELECT feed, count(*) AS width FROM declared GROUP BY feed) USING (feed)
    WHERE line_no > 1 AND well_quoted AND len(fields) = width AND line_id NOT IN (FROM misfits)
)
