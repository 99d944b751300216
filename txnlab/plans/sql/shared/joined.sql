train_joined AS (FROM train_transaction LEFT JOIN train_identity USING (TransactionID)),
test_joined AS (FROM test_transaction LEFT JOIN test_identity USING (TransactionID))
