SELECT ProductCD, count(*) AS n, count(*) / sum(count(*)) OVER () AS proportion
FROM train_transaction GROUP BY ProductCD
