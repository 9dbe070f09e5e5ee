SELECT trade_date, (row_number() OVER (ORDER BY trade_date) - 1)::INTEGER AS day_index, count(*) AS ticker_count
FROM complete_rows GROUP BY trade_date
