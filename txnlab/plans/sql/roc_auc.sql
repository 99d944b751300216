WITH points AS (
    SELECT isFraud AS label, unnest(['V116', 'V117', 'V118', 'V119', 'V120']) AS series,
           unnest([V116, V117, V118, V119, V120]) AS x
    FROM train_transaction
), {{areas}}
SELECT series AS column_name, n_fraud, n_other, auc FROM areas
