WITH {{profile}},
kept AS (
    SELECT split, column_name, num_value, CASE WHEN isinf(num_value) THEN NULL ELSE val END AS cleaned
    FROM cells
    WHERE is_feature AND column_name NOT IN (SELECT column_name FROM profile WHERE top_count * 10 > n_rows * 9)
)
SELECT split, column_name AS feature, count(*) AS n_rows, count(*) - count(cleaned) AS n_null,
       count(*) FILTER (isnan(num_value)) AS n_nan, count(DISTINCT [cleaned]) AS n_distinct
FROM kept GROUP BY split, column_name
