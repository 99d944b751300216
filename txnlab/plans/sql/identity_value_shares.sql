WITH {{cells}}
SELECT column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, num_value NULLS FIRST)::INT AS rank_no,
       num_value, count(*) AS n, count(*) / (SELECT count(*) FROM train_joined) AS proportion
FROM cells WHERE split = 'train' AND column_name IN ('id_03', 'id_04', 'id_11')
GROUP BY column_name, num_value
QUALIFY rank_no <= if(column_name = 'id_11', 10, 5)
