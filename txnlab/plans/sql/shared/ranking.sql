-- Ranks points(column_name, category, label) by fraud rate.
ranking AS (
    SELECT column_name,
           row_number() OVER (PARTITION BY column_name ORDER BY fraud_rate DESC, category)::INT AS rank_no,
           category, total, fraud, fraud_rate
    FROM (
        SELECT column_name, category, count(*) AS total, sum(label)::BIGINT AS fraud,
               sum(label) / count(*) * 100 AS fraud_rate
        FROM points WHERE category IS NOT NULL GROUP BY column_name, category HAVING count(*) >= 50
    )
    QUALIFY rank_no <= 20
)
