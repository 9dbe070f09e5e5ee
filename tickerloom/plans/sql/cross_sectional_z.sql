SELECT ticker, trade_date, log_return,
       CASE WHEN min(log_return) OVER w < max(log_return) OVER w
            THEN (log_return - avg(log_return) OVER w) / stddev_samp(log_return) OVER w END AS cross_sectional_z
FROM log_returns WINDOW w AS (PARTITION BY trade_date)
