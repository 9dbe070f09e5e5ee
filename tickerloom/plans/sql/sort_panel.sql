SELECT * FROM clean_panel ORDER BY trade_date, ticker
