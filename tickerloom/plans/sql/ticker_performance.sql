WITH grown AS (
    SELECT ticker, trade_date, log_return AS r,
           exp(sum(log_return) OVER (PARTITION BY ticker ORDER BY trade_date)) AS equity
    FROM log_returns WHERE log_return IS NOT NULL
)
SELECT ticker,
       count(*) AS trading_days, exp(sum(r)) - 1 AS total_return, pow(exp(sum(r)), 252 / count(*)) - 1 AS cagr,
       stddev_samp(r) * sqrt(252) AS volatility, 252 * avg(r) / nullif(volatility, 0) AS sharpe,
       252 * avg(r) / CASE WHEN min(r) >= 0 THEN 1e-9
                           ELSE nullif(stddev_samp(r) FILTER (r < 0), 0) * sqrt(252) END AS sortino,
       max(1 - equity / peak) AS max_drawdown
FROM (SELECT *, greatest(1, max(equity) OVER (PARTITION BY ticker ORDER BY trade_date)) AS peak FROM grown)
GROUP BY ticker
