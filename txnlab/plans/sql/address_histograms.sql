WITH points AS (
    SELECT series, 500 AS bins, x, isFraud AS label
    FROM (UNPIVOT train_transaction ON addr1, addr2 INTO NAME series VALUE x)
), {{histogram}}
SELECT series AS column_name, bin_no, lo, hi, n FROM histogram
