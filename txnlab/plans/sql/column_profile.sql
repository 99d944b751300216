WITH {{profile}}
SELECT split, column_name, n_rows, n_null, n_distinct, top_count FROM profile
