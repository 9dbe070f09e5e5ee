-- Every delivery with its trading day, and with prices that are not finite as null.
SELECT bar_id, ticker, date_text, volume,
       CASE WHEN regexp_matches(date_text, '^\d{4}-\d{2}-\d{2}')
            THEN TRY_CAST(date_text[1:10] AS DATE) END AS trade_date,
       CASE WHEN isfinite(open_price) THEN open_price END AS open_price,
       CASE WHEN isfinite(high_price) THEN high_price END AS high_price,
       CASE WHEN isfinite(low_price) THEN low_price END AS low_price,
       CASE WHEN isfinite(close_price) THEN close_price END AS close_price
FROM raw_bars
