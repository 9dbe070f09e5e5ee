SELECT ticker, trade_date,
       last_value(open_price IGNORE NULLS) OVER w AS open_price,
       last_value(high_price IGNORE NULLS) OVER w AS high_price,
       last_value(low_price IGNORE NULLS) OVER w AS low_price,
       last_value(close_price IGNORE NULLS) OVER w AS close_price,
       volume, bar_id
FROM current_bars
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS UNBOUNDED PRECEDING)
