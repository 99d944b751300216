WITH {{joined}}
SELECT R_emaildomain, count(*) AS n FROM train_joined GROUP BY R_emaildomain
