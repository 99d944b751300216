-- Summarises points(split, column_name, x).
summary AS (
    SELECT split, column_name, n, n_null, n_nonfinite, mean, std, sorted[1] AS min_value,
           sorted[1 + floor((n - 1) * 0.25 + 0.5)::BIGINT] AS q25,
           sorted[1 + floor((n - 1) * 0.5 + 0.5)::BIGINT] AS q50,
           sorted[1 + floor((n - 1) * 0.75 + 0.5)::BIGINT] AS q75,
           sorted[n] AS max_value
    FROM (
        SELECT split, column_name, count(finite) AS n, count(*) - count(x) AS n_null,
               count(x) - count(finite) AS n_nonfinite, avg(finite) AS mean,
               stddev_samp(finite) AS std, list(finite ORDER BY finite NULLS LAST) AS sorted
        FROM (SELECT *, if(isfinite(x), x, NULL) AS finite FROM points)
        GROUP BY ALL
    )
)
