WITH {{cells}},
points AS (
    SELECT column_name AS series, num_value AS x, label
    FROM cells WHERE split = 'train' AND is_feature AND NOT is_category
), {{areas}}
SELECT series AS column_name, n_fraud, n_other, auc FROM areas
