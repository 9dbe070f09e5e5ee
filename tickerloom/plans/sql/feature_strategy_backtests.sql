WITH signals AS (
    SELECT ticker, trade_date, target_fwd_return, inv_vol, feature,
           unnest(['high', 'low']) AS direction, unnest([1, -1]) * round(value, 9) AS prediction
    FROM (SELECT *, 1 / (volatility_14d + 1e-6) AS inv_vol FROM complete_rows)
    UNPIVOT (value FOR feature IN (price_to_sma_20, volatility_14d, rsi_14, return_lag1, return_lag2, return_lag3,
                                   obv_signal, macd_histogram, bb_width, cross_sectional_z))
), picks AS (
    SELECT * FROM signals
    QUALIFY row_number() OVER (PARTITION BY feature, direction, trade_date ORDER BY prediction DESC, ticker) <= 5
), days AS (
    SELECT feature, direction, sum(inv_vol * target_fwd_return) / sum(inv_vol) AS r
    FROM picks GROUP BY feature, direction, trade_date
)
SELECT feature, direction,
       count(*) AS trading_days, exp(sum(r)) - 1 AS total_return, pow(exp(sum(r)), 252 / count(*)) - 1 AS cagr,
       stddev_samp(r) * sqrt(252) AS volatility, 252 * avg(r) / nullif(volatility, 0) AS sharpe,
       252 * avg(r) / CASE WHEN min(r) >= 0 THEN 1e-9
                           ELSE nullif(stddev_samp(r) FILTER (r < 0), 0) * sqrt(252) END AS sortino
FROM days GROUP BY feature, direction
