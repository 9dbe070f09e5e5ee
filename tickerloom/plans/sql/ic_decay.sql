WITH returns AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS row_no FROM log_returns
), wanted AS (
    SELECT ticker, trade_date, prediction, row_no, unnest(range(1, 11)) AS horizon
    FROM scored_panel JOIN returns USING (ticker, trade_date) WHERE prediction IS NOT NULL
), pairs AS (
    SELECT horizon, w.trade_date, prediction AS x, log_return AS y
    FROM wanted w JOIN returns r ON r.ticker = w.ticker AND r.row_no = w.row_no + horizon WHERE log_return IS NOT NULL
), ranked AS (
    SELECT horizon, trade_date,
           rank() OVER (PARTITION BY horizon, trade_date ORDER BY x)
               + count(*) OVER (PARTITION BY horizon, trade_date, x) / 2 AS a,
           rank() OVER (PARTITION BY horizon, trade_date ORDER BY y)
               + count(*) OVER (PARTITION BY horizon, trade_date, y) / 2 AS b
    FROM pairs
), days AS (
    SELECT horizon, count(*) AS pairs, corr(a, b) AS ic
    FROM ranked GROUP BY horizon, trade_date HAVING min(a) < max(a) AND min(b) < max(b)
)
SELECT horizon::INTEGER AS horizon, count(ic) AS ic_days, coalesce(sum(pairs), 0)::BIGINT AS pair_count,
       avg(ic) AS mean_ic
FROM range(1, 11) AS horizons(horizon) LEFT JOIN days USING (horizon) GROUP BY 1
