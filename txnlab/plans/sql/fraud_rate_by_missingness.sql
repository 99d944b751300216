WITH {{cells}}
SELECT column_name, count(*) - count(val) AS n_null, count(val) AS n_present,
       avg(label) FILTER (val IS NULL) AS rate_null, avg(label) FILTER (val IS NOT NULL) AS rate_present
FROM cells WHERE split = 'train' AND is_feature GROUP BY column_name
