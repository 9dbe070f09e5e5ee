WITH bars AS (
    SELECT *, trade_date IS NOT NULL AND bar_id = max(bar_id) OVER (PARTITION BY ticker, trade_date) AS counts
    FROM (SELECT *, count(*) AS copies FROM dated_bars WHERE ticker IS NOT NULL GROUP BY ALL)
)
SELECT ticker, sum(copies)::BIGINT AS raw_rows, sum(copies - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (trade_date IS NULL) AS bad_dates,
       count(*) FILTER (trade_date IS NOT NULL AND NOT counts) AS superseded,
       count(*) FILTER (counts) AS current_bars,
       count(*) FILTER (counts AND close_price IS NULL) AS missing_close,
       count(*) FILTER (counts AND volume IS NULL) AS missing_volume,
       count(*) FILTER (counts AND close_price <= 0) AS nonpositive_close,
       count(*) FILTER (counts AND high_price < low_price) AS high_below_low
FROM bars GROUP BY ticker
