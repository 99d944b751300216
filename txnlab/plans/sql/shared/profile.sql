{{cells}},
profile AS (
    SELECT split, column_name, is_feature, sum(n)::BIGINT AS n_rows,
           sum(if(val IS NULL, n, 0))::BIGINT AS n_null, count(*) AS n_distinct, max(n) AS top_count
    FROM (SELECT split, column_name, is_feature, val, count(*) AS n FROM cells GROUP BY ALL)
    GROUP BY ALL
)
