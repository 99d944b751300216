WITH {{cells}}
SELECT column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY num_value NULLS LAST, text_value NULLS LAST) - 1 AS code,
       num_value, text_value, count(*) AS n
FROM cells WHERE is_category GROUP BY column_name, num_value, text_value
