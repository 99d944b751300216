WITH {{joined}},
domains AS (UNPIVOT train_joined ON P_emaildomain, R_emaildomain INTO NAME column_name VALUE email_domain)
SELECT column_name, population,
       row_number() OVER (PARTITION BY column_name, population ORDER BY count(*) DESC, email_domain)::INT AS rank_no,
       email_domain, count(*) AS n
FROM (SELECT 'all' AS population, * FROM domains UNION ALL SELECT 'fraud', * FROM domains WHERE isFraud = 1)
GROUP BY column_name, population, email_domain
QUALIFY rank_no <= if(population = 'all', 20, 10)
