WITH {{cells}}
SELECT split, column_name, count(*) FILTER (isinf(num_value)) AS n_replaced,
       count(*) - count(val) + n_replaced AS n_null, count(*) FILTER (isnan(num_value)) AS n_nan,
       count(*) FILTER (isfinite(num_value)) AS n_finite
FROM cells WHERE type = 'DOUBLE' GROUP BY split, column_name
