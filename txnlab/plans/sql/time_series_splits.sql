WITH numbered AS (
    SELECT TransactionID, row_number() OVER (ORDER BY TransactionDT, TransactionID) - 1 AS row_no,
           count(*) OVER () AS n, n // 6 AS m
    FROM train_transaction
)
SELECT split_no, TransactionID, if(row_no < n - (6 - split_no) * m, 'train', 'valid') AS subset
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS split_no FROM numbered)
WHERE m > 0 AND row_no < n - (5 - split_no) * m
