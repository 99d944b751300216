WITH {{profile}}
SELECT split, column_name, n_null, n_null / n_rows AS null_share FROM profile WHERE n_null * 10 > n_rows * 9
