-- Bins points(series, bins, x, label).
ranges AS (
    SELECT series, bins, min(x) - if(min(x) = max(x), 0.5, 0) AS a,
           max(x) + if(min(x) = max(x), 0.5, 0) AS b
    FROM points WHERE isfinite(x) GROUP BY series, bins
), edges AS (
    SELECT series, bins, bin_no::INT AS bin_no, a + bin_no * ((b - a) / bins) AS lo,
           if(bin_no = bins - 1, b, a + (bin_no + 1) * ((b - a) / bins)) AS hi
    FROM (SELECT *, unnest(range(bins)) AS bin_no FROM ranges)
), histogram AS (
    SELECT e.series, e.bins, bin_no, lo, hi, count(x) AS n, count(x) FILTER (label = 1) AS n_fraud
    FROM edges e LEFT JOIN points p
        ON e.series = p.series AND e.bins = p.bins AND x >= lo AND x <= hi
        AND (x < hi OR bin_no = e.bins - 1)
    GROUP BY ALL
)
