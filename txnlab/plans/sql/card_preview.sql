SELECT TransactionID, COLUMNS('card') FROM train_transaction ORDER BY TransactionID LIMIT 5
