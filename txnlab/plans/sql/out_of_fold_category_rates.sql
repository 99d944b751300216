WITH {{joined}},
folds AS (
    SELECT TransactionID, ntile(5) OVER (ORDER BY TransactionDT, TransactionID)::INT AS fold
    FROM train_transaction
), numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, *
    FROM (SELECT 'train' AS split, * FROM train_joined JOIN folds USING (TransactionID)
          UNION ALL BY NAME SELECT 'test' AS split, * FROM test_joined)
), as_text AS (
    SELECT row_no, split, TransactionID, fold, isFraud,
           list_transform(
               list_value(UNPACK(to_json(COLUMNS(
                   '^(ProductCD|card\d|addr\d|._emaildomain|M\d|id_(1[2-9]|[23]\d)|Device.*)$'))::VARCHAR)),
               lambda v: if(v = '-0.0', '0.0', coalesce(v, 'null'))) AS vals
    FROM numbered
), cells AS (
    SELECT * EXCLUDE (vals), unnest(vals) AS val, generate_subscripts(vals, 1) AS place FROM as_text
), counted AS (
    SELECT *, count(isFraud) OVER everywhere - count(isFraud) OVER own AS total,
           sum(coalesce(isFraud, 0)) OVER everywhere - sum(coalesce(isFraud, 0)) OVER own AS fraud
    FROM cells
    WINDOW everywhere AS (PARTITION BY place, val), own AS (PARTITION BY place, val, fold)
)
SELECT split, TransactionID, fold, list(total ORDER BY place) AS totals,
       list(fraud / nullif(total, 0) ORDER BY place) AS rates
FROM counted GROUP BY row_no, split, TransactionID, fold
