WITH {{joined}},
points AS (
    SELECT 'OS_id_30' AS column_name, isFraud AS label,
           replace(regexp_extract(id_30, '(?s)^(.*) ', 1), ' ', '_') AS category
    FROM train_joined
    UNION ALL SELECT 'DeviceName', isFraud, string_split(DeviceInfo, '/')[1] FROM train_joined
), {{ranking}}
SELECT column_name AS feature, rank_no, category, total, fraud, fraud_rate FROM ranking
