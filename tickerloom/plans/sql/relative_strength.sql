SELECT ticker, trade_date,
       CASE WHEN row_no >= 14
            THEN 100 * sum(greatest(change, 0)) OVER w / nullif(sum(abs(change)) OVER w, 0) END AS rsi_14
FROM (SELECT *, coalesce(close_price - previous_close, 0) AS change FROM close_changes)
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS 13 PRECEDING)
