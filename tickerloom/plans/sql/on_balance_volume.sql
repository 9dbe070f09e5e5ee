WITH running AS (
    SELECT ticker, trade_date,
           sum(sign(close_price - previous_close) * volume)
               OVER (PARTITION BY ticker ORDER BY trade_date)::DOUBLE AS obv
    FROM close_changes
), frames AS (
    SELECT *, list(obv) OVER (PARTITION BY ticker ORDER BY trade_date ROWS 19 PRECEDING) AS recent FROM running
)
SELECT ticker, trade_date, obv,
       CASE WHEN list_count(recent) = 20
            THEN (obv - list_avg(recent)) / nullif(list_stddev_samp(recent), 0) END AS obv_signal
FROM frames
