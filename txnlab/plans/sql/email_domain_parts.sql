WITH {{keys}}
SELECT split, TransactionID,
       p[1] AS P_emaildomain_1, p[2] AS P_emaildomain_2, p[3] AS P_emaildomain_3,
       r[1] AS R_emaildomain_1, r[2] AS R_emaildomain_2, r[3] AS R_emaildomain_3
FROM (SELECT *, string_split(P_emaildomain, '.') AS p, string_split(R_emaildomain, '.') AS r FROM payments)
