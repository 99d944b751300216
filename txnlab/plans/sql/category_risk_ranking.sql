WITH {{cells}},
points AS (
    SELECT column_name, {'number': num_value, 'text': text_value} AS category, label
    FROM cells WHERE split = 'train' AND is_category AND val IS NOT NULL
), {{ranking}}
SELECT column_name, rank_no, category.number AS num_value, category.text AS text_value,
       total, fraud, fraud_rate
FROM ranking
