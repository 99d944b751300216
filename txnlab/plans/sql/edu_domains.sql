SELECT DISTINCT column_name, email_domain
FROM (UNPIVOT train_transaction ON P_emaildomain, R_emaildomain INTO NAME column_name VALUE email_domain)
WHERE ends_with(email_domain, '.edu')
