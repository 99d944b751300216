SELECT TransactionID, TransactionDT, ntile(5) OVER (ORDER BY TransactionDT, TransactionID)::INT AS fold
FROM train_transaction
