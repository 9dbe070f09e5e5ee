WITH ranked AS (
    SELECT feature, trade_date,
           rank() OVER (PARTITION BY feature, trade_date ORDER BY x)
               + count(*) OVER (PARTITION BY feature, trade_date, x) / 2 AS a,
           rank() OVER (PARTITION BY feature, trade_date ORDER BY y)
               + count(*) OVER (PARTITION BY feature, trade_date, y) / 2 AS b
    FROM (SELECT feature, trade_date, round(value, 9) AS x, target AS y FROM feature_values)
), days AS (
    SELECT feature, CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS ic
    FROM ranked GROUP BY feature, trade_date
)
SELECT feature, count(ic) AS ic_days, avg(ic) AS mean_ic, stddev_samp(ic) AS ic_std
FROM feature_names LEFT JOIN days USING (feature) GROUP BY feature
