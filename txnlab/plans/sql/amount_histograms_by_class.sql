WITH points AS (
    SELECT {'label': isFraud, 'scale': 'raw'} AS series, 100 AS bins, TransactionAmt AS x, isFraud AS label
    FROM train_transaction
    UNION ALL
    SELECT {'label': isFraud, 'scale': 'log'}, 100, ln(1 + TransactionAmt), isFraud
    FROM train_transaction WHERE isfinite(TransactionAmt) AND TransactionAmt > -1
), {{histogram}}
SELECT series.label AS isFraud, series.scale AS amount_scale, bin_no, lo, hi, n FROM histogram
