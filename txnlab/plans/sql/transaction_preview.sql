SELECT * FROM train_transaction ORDER BY TransactionID LIMIT 5
