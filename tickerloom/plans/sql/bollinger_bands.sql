WITH frames AS (
    SELECT *, list(close_price) OVER (PARTITION BY ticker ORDER BY trade_date ROWS 19 PRECEDING) AS closes
    FROM clean_panel
), described AS (
    SELECT *, CASE WHEN len(closes) = 20 THEN list_avg(closes) END AS sma_20, list_stddev_samp(closes) AS std
    FROM frames
)
SELECT ticker, trade_date, sma_20, close_price / nullif(sma_20, 0) - 1 AS price_to_sma_20,
       sma_20 + 2 * std AS upper_band, sma_20 - 2 * std AS lower_band, 4 * std / nullif(sma_20, 0) AS bb_width
FROM described
