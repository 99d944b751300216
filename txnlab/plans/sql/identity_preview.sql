SELECT * FROM train_identity ORDER BY ALL NULLS FIRST LIMIT 5
