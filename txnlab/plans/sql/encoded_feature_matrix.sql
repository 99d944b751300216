WITH {{cells}},
codes AS (
    SELECT column_name, val,
           row_number() OVER (PARTITION BY column_name ORDER BY num_value, text_value) - 1 AS code
    FROM cells WHERE split = 'train' AND is_category AND (isfinite(num_value) OR text_value IS NOT NULL)
    GROUP BY column_name, val, num_value, text_value
), places AS (
    FROM (SELECT column_name, row_number() OVER () AS place
          FROM (DESCRIBE FROM train_transaction JOIN train_identity USING (TransactionID)))
    JOIN (SELECT DISTINCT column_name, is_category FROM cells WHERE is_feature) USING (column_name)
), wide AS (
    SELECT 'train' AS split, row_number() OVER () AS row_no, TransactionID AS id, isFraud AS label, {{boxed}}
    FROM train_joined
    UNION ALL BY NAME
    SELECT 'test' AS split, row_number() OVER () AS row_no, TransactionID AS id, {{boxed}}
    FROM test_joined
), entries AS (
    SELECT split, row_no, id, label, column_name, {{unboxed}}
    FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (split, row_no, id, label)) INTO NAME column_name VALUE cell)
)
SELECT split, id AS TransactionID, label AS isFraud,
       list(CASE WHEN is_category THEN code WHEN isfinite(num_value) THEN num_value END ORDER BY place) AS features
FROM entries JOIN places USING (column_name) LEFT JOIN codes USING (column_name, val)
GROUP BY split, row_no, id, label
