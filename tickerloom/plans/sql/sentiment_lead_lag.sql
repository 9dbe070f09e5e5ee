WITH days AS (
    SELECT ticker, has_news, macro_sentiment, log_return,
           row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS row_no
    FROM attach_sentiment JOIN log_returns USING (ticker, trade_date)
), pairs AS (
    SELECT a.ticker, shift_rows, CASE WHEN b.log_return IS NOT NULL THEN a.macro_sentiment END AS x, b.log_return AS y
    FROM (SELECT *, unnest(range(-5, 6))::INTEGER AS shift_rows FROM days) a
    LEFT JOIN days b ON a.ticker = b.ticker AND b.row_no = CASE WHEN a.has_news THEN a.row_no + shift_rows END
)
SELECT ticker, shift_rows, count(y) AS pair_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs GROUP BY ticker, shift_rows
