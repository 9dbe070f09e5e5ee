SELECT ticker, trade_date, log_return, lead(log_return) OVER w AS target_fwd_return,
       lag(log_return, 1) OVER w AS return_lag1, lag(log_return, 2) OVER w AS return_lag2,
       lag(log_return, 3) OVER w AS return_lag3
FROM (
    SELECT *, CASE WHEN close_price > 0 AND previous_close > 0 THEN ln(close_price / previous_close) END AS log_return
    FROM close_changes
)
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
