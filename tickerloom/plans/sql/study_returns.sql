SELECT ticker, trade_date, log_return FROM clean_panel JOIN log_returns USING (ticker, trade_date)
WHERE open_price IS NOT NULL AND high_price IS NOT NULL AND low_price IS NOT NULL AND log_return IS NOT NULL
