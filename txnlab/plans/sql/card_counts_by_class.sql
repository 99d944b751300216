SELECT column_name, isFraud, category, count(*) AS n
FROM (UNPIVOT train_transaction ON card4, card6 INTO NAME column_name VALUE category)
GROUP BY ALL
