WITH {{joined}}
SELECT DeviceType, count(*) AS n, sum(isFraud)::BIGINT AS n_fraud, n_fraud / n AS fraud_rate,
       row_number() OVER (ORDER BY fraud_rate, DeviceType)::INT AS rank_no
FROM train_joined WHERE DeviceType IS NOT NULL GROUP BY DeviceType
