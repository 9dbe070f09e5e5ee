SELECT ticker, trade_date, open_price, high_price, low_price, close_price, volume, bar_id FROM dated_bars
UNION ALL BY NAME SELECT * FROM downloaded_bars
