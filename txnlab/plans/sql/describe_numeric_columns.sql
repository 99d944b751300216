WITH {{cells}},
points AS (
    SELECT split, column_name, num_value AS x
    FROM cells WHERE type != 'VARCHAR' AND column_name != 'TransactionID'
), {{summary}}
SELECT * FROM summary
