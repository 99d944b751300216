WITH {{joined}},
points AS (
    SELECT column_name, category, isFraud AS label
    FROM (UNPIVOT train_joined ON P_emaildomain, R_emaildomain INTO NAME column_name VALUE category)
), {{ranking}}
SELECT column_name, rank_no, category AS email_domain, total, fraud, fraud_rate FROM ranking
