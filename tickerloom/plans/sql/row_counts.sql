SELECT ticker, count(*) AS row_count, count(close_price) AS matching_rows FROM dated_bars GROUP BY ticker
