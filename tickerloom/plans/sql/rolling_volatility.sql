SELECT ticker, trade_date, CASE WHEN list_count(returns) = 14 THEN list_stddev_samp(returns) END AS volatility_14d
FROM (SELECT *, list(log_return) OVER (PARTITION BY ticker ORDER BY trade_date ROWS 13 PRECEDING) AS returns
FROM log_returns)
