WITH {{profile}}
SELECT column_name,
       bool_or(split = 'train' AND n_null * 10 > n_rows * 9) AS sparse_train,
       bool_or(split = 'test' AND n_null * 10 > n_rows * 9) AS sparse_test,
       bool_or(split = 'train' AND top_count * 10 > n_rows * 9) AS dominated_train,
       bool_or(split = 'test' AND top_count * 10 > n_rows * 9) AS dominated_test,
       is_feature AND (sparse_train OR sparse_test OR dominated_train OR dominated_test) AS dropped
FROM profile GROUP BY column_name, is_feature
