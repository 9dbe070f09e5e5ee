SELECT side,
       count(*) AS trading_days, exp(sum(r)) - 1 AS total_return, pow(exp(sum(r)), 252 / count(*)) - 1 AS cagr,
       stddev_samp(r) * sqrt(252) AS volatility, 252 * avg(r) / nullif(volatility, 0) AS sharpe,
       252 * avg(r) / CASE WHEN min(r) >= 0 THEN 1e-9
                           ELSE nullif(stddev_samp(r) FILTER (r < 0), 0) * sqrt(252) END AS sortino,
       100000 * total_return AS pnl
FROM side_returns GROUP BY side
