WITH {{good_records}}
SELECT feed, file_name, count(*) FILTER (line_no > 1) AS n_records, count(f) AS n_good,
       n_records - n_good AS n_bad, count(DISTINCT f[1]::BIGINT) AS n_ids,
       coalesce(sum(len(f) - list_count(f)), 0)::BIGINT AS n_null_fields
FROM csv_lines LEFT JOIN good_records USING (line_id, feed)
GROUP BY feed, file_name
