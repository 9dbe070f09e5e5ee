WITH listed AS (
    SELECT *, CASE WHEN prediction IS NOT NULL
                    AND row_number()
                        OVER (PARTITION BY list_id, trade_date ORDER BY prediction DESC NULLS LAST, ticker) <= 5
                   THEN 1 / (volatility_14d + 1e-6) END AS inv_vol
    FROM (SELECT DISTINCT list_id, ticker FROM watchlists) JOIN scored_panel USING (ticker)
), days AS (
    SELECT list_id, unnest(['strategy', 'benchmark']) AS side,
           unnest([coalesce(sum(inv_vol * target_fwd_return) / sum(inv_vol), 0), avg(target_fwd_return)]) AS r
    FROM listed GROUP BY list_id, trade_date
)
SELECT list_id, side, ticker_count,
       count(*) AS trading_days, exp(sum(r)) - 1 AS total_return, pow(exp(sum(r)), 252 / count(*)) - 1 AS cagr,
       stddev_samp(r) * sqrt(252) AS volatility, 252 * avg(r) / nullif(volatility, 0) AS sharpe,
       252 * avg(r) / CASE WHEN min(r) >= 0 THEN 1e-9
                           ELSE nullif(stddev_samp(r) FILTER (r < 0), 0) * sqrt(252) END AS sortino
FROM days JOIN (SELECT list_id, count(DISTINCT ticker) AS ticker_count FROM listed GROUP BY list_id) USING (list_id)
GROUP BY list_id, side, ticker_count
