WITH boxes AS (
    SELECT 'train_transaction' AS table_name, {{boxed}} FROM train_transaction
    UNION ALL BY NAME SELECT 'train_identity' AS table_name, {{boxed}} FROM train_identity
    UNION ALL BY NAME SELECT 'test_transaction' AS table_name, {{boxed}} FROM test_transaction
    UNION ALL BY NAME SELECT 'test_identity' AS table_name, {{boxed}} FROM test_identity
), cells AS (
    SELECT table_name, column_name, {{unboxed}}
    FROM (UNPIVOT boxes ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE cell)
)
SELECT table_name, column_name, count(*) AS n_rows, count(*) - count(nullif(val, '')) AS n_null,
       count(*) FILTER (NOT isfinite(num_value)) AS n_nonfinite,
       count(DISTINCT coalesce(val, '')) AS n_distinct,
       coalesce(sum(length(text_value)), 0)::BIGINT AS n_chars
FROM cells GROUP BY table_name, column_name
