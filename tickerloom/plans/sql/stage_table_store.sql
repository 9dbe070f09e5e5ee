SELECT *, year(trade_date)::INTEGER AS trade_year FROM clean_panel
