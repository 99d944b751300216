WITH {{cells}},
levels AS (
    SELECT column_name, val FROM cells WHERE split = 'train' AND is_category
    UNION
    SELECT column_name || '_' || part, string_split(val, '.')[part]
    FROM (SELECT *, unnest([1, 2, 3]) AS part FROM cells WHERE split = 'train' AND column_name LIKE '%emaildomain')
)
SELECT column_name, count(*) AS n_distinct FROM levels GROUP BY column_name
