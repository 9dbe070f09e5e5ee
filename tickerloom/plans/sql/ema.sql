SELECT ticker, trade_date, close_price,
       list_reduce(closes, lambda y, x: y + (x - y) * 2 / 51) AS ema_50,
       list_reduce(closes, lambda y, x: y + (x - y) * 2 / 201) AS ema_200
FROM (SELECT *, list(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS closes FROM clean_panel)
