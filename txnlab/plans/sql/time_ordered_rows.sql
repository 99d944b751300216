SELECT TransactionID, TransactionDT, isFraud,
       row_number() OVER (ORDER BY TransactionDT, TransactionID) - 1 AS row_no
FROM train_transaction
