WITH {{cells}}
SELECT column_name, num_value, text_value, count(*) AS n
FROM cells WHERE is_category AND val IS NOT NULL
GROUP BY column_name, val, num_value, text_value HAVING bool_and(split = 'test')
