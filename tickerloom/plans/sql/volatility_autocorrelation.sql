WITH series AS (
    SELECT ticker, abs(log_return) - avg(abs(log_return)) OVER w AS x, count(*) OVER w AS n,
           row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS t
    FROM study_returns WINDOW w AS (PARTITION BY ticker)
    QUALIFY min(abs(log_return)) OVER w < max(abs(log_return)) OVER w
), sums AS (
    SELECT a.ticker, lag_rows, a.n, sum(a.x * b.x) AS products
    FROM (SELECT *, unnest(range(41))::INTEGER AS lag_rows FROM series) a
    JOIN series b ON a.ticker = b.ticker AND b.t = a.t - lag_rows GROUP BY ALL
), correlations AS (
    SELECT *, products / first_value(products) OVER (PARTITION BY ticker ORDER BY lag_rows) AS acf FROM sums
)
SELECT ticker, lag_rows, acf,
       CASE WHEN lag_rows = 0 THEN 0
            ELSE 1.96 * sqrt((1 + 2 * coalesce(sum(acf * acf) FILTER (lag_rows > 0) OVER w, 0)) / n) END AS band
FROM correlations WINDOW w AS (PARTITION BY ticker ORDER BY lag_rows ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
