lines AS (
    SELECT *,
           regexp_full_match(line_text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') AS well_quoted,
           [if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM csv_lines
), fields AS (
    SELECT *,
           regexp_full_match(field, '[+-]?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL AS is_bigint,
           regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|-?inf|NaN') AS is_double
    FROM (
        SELECT line_id, feed, unnest(fields) AS field, generate_subscripts(fields, 1) AS place
        FROM lines WHERE well_quoted
    )
)
