-- The recurrences are folded over each row's whole history.
WITH averages AS (
    SELECT ticker, trade_date,
           list_reduce(closes, lambda y, x: y + (x - y) * 2 / 13) AS ema_12,
           list_reduce(closes, lambda y, x: y + (x - y) * 2 / 27) AS ema_26
    FROM (SELECT *, list(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS closes FROM clean_panel)
), signals AS (
    SELECT * EXCLUDE (lines), ema_12 - ema_26 AS macd_line,
           list_reduce(lines, lambda y, x: y + (x - y) * 2 / 10) AS macd_signal
    FROM (SELECT *, list(ema_12 - ema_26) OVER (PARTITION BY ticker ORDER BY trade_date) AS lines FROM averages)
)
SELECT *, macd_line - macd_signal AS macd_histogram FROM signals
