WITH points AS (
    UNPIVOT (SELECT 77 AS bins, isFraud AS label, card1::DOUBLE AS card1, card2, card3, card5
             FROM train_transaction)
    ON card1, card2, card3, card5 INTO NAME series VALUE x
), {{histogram}}
SELECT series AS column_name, bin_no, lo, hi, NULL::VARCHAR AS category, n FROM histogram
UNION ALL
SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT,
       NULL, NULL, category, count(*)
FROM (UNPIVOT train_transaction ON card4, card6 INTO NAME column_name VALUE category)
GROUP BY column_name, category
