WITH {{joined}},
points AS (
    SELECT series, 77 AS bins, x, isFraud AS label
    FROM (UNPIVOT train_joined ON COLUMNS('^id_(0\d|10|11)$') INTO NAME series VALUE x)
    UNION ALL SELECT 'id_07', 15, id_07, isFraud FROM train_joined
), {{histogram}}
SELECT series AS column_name, bins AS n_bins, bin_no, lo, hi, n FROM histogram
