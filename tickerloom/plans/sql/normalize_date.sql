SELECT bar_id, ticker, date_text, trade_date FROM dated_bars
