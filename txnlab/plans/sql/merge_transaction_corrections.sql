WITH {{good_records}},
latest AS (
    SELECT f[1]::BIGINT AS TransactionID, f[2]::INT AS isFraud, f[3]::BIGINT AS TransactionDT,
           f[4]::DOUBLE AS TransactionAmt, line_id
    FROM good_records WHERE feed = 'train_transaction'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY TransactionID)
)
SELECT *, if(TransactionID IN (SELECT TransactionID FROM train_transaction), 'updated', 'inserted') AS outcome
FROM latest
UNION ALL
SELECT TransactionID, isFraud, TransactionDT, TransactionAmt, NULL, 'kept'
FROM train_transaction ANTI JOIN latest USING (TransactionID)
