SELECT DISTINCT R_emaildomain FROM train_transaction
