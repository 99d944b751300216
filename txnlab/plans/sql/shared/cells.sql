{{joined}},
boxes AS (
    UNPIVOT (SELECT 'train' AS split, isFraud AS label, {{boxed}} FROM train_joined)
    ON COLUMNS(* EXCLUDE (split, label)) INTO NAME column_name VALUE cell
), test_boxes AS (
    UNPIVOT (SELECT 'test' AS split, NULL::INT AS label, {{boxed}} FROM test_joined)
    ON COLUMNS(* EXCLUDE (split, label)) INTO NAME column_name VALUE cell
), cells AS (
    SELECT split, label, column_name, {{unboxed}},
           column_name NOT IN ('TransactionID', 'TransactionDT', 'isFraud') AS is_feature,
           regexp_full_match(column_name,
               'ProductCD|card\d|addr\d|._emaildomain|M\d|id_(1[2-9]|[23]\d)|Device.*') AS is_category
    FROM (FROM boxes UNION ALL FROM test_boxes)
)
