WITH {{profile}}
SELECT split, column_name, top_count, top_count / n_rows AS top_share, n_null = top_count AS top_is_null
FROM profile WHERE top_count * 10 > n_rows * 9
