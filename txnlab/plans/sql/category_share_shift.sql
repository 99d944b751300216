WITH {{cells}},
shares AS (
    SELECT column_name,
           count(*) FILTER (split = 'train') / (SELECT count(*) FROM train_joined) AS train,
           count(*) FILTER (split = 'test') / (SELECT count(*) FROM test_joined) AS test
    FROM cells WHERE is_category GROUP BY column_name, val
)
SELECT column_name, count(*) AS n_values, count(*) FILTER (train > 0 AND test > 0) AS n_shared,
       sum(abs(train - test)) / 2 AS shift
FROM shares GROUP BY column_name
