WITH {{lines}},
headers AS (FROM lines WHERE line_no = 1 AND well_quoted),
named AS (
    SELECT r.feed, h.fields[place] AS column_name, field, is_bigint, is_double
    FROM lines r JOIN headers h USING (feed, file_name) JOIN fields f ON f.line_id = r.line_id
    WHERE r.line_no > 1 AND r.line_text != h.line_text AND len(r.fields) = len(h.fields)
    UNION ALL
    SELECT feed, unnest(fields), NULL, NULL, NULL FROM headers
)
SELECT feed, column_name,
       CASE WHEN bool_and(is_bigint) FILTER (field != '') THEN 'bigint'
            WHEN bool_and(is_double) FILTER (field != '') THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (field != '') AS n_filled, count(*) FILTER (field = '') AS n_empty
FROM named GROUP BY feed, column_name
