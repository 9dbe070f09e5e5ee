WITH sized AS (
    SELECT trade_date, target_fwd_return, top_n,
           CASE WHEN daily_rank <= top_n THEN 1 / (volatility_14d + 1e-6) END AS weight
    FROM (SELECT *, unnest([1, 3, 5, 10, 20, 50, 100]) AS top_n
          FROM scored_panel JOIN portfolio_positions USING (ticker, trade_date))
), days AS (
    SELECT top_n, count(weight) AS holdings, coalesce(sum(weight * target_fwd_return) / sum(weight), 0) AS r
    FROM sized GROUP BY top_n, trade_date
)
SELECT top_n, avg(holdings) AS mean_holdings,
       count(*) AS trading_days, exp(sum(r)) - 1 AS total_return, pow(exp(sum(r)), 252 / count(*)) - 1 AS cagr,
       stddev_samp(r) * sqrt(252) AS volatility, 252 * avg(r) / nullif(volatility, 0) AS sharpe,
       252 * avg(r) / CASE WHEN min(r) >= 0 THEN 1e-9
                           ELSE nullif(stddev_samp(r) FILTER (r < 0), 0) * sqrt(252) END AS sortino
FROM days GROUP BY top_n
