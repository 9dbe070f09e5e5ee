SELECT ticker, trade_date, row_no AS bar_count, close_price, sma_20, bb_width, volatility_14d, rsi_14, obv,
       macd_line, macd_histogram
FROM close_changes
JOIN bollinger_bands USING (ticker, trade_date)
JOIN rolling_volatility USING (ticker, trade_date)
JOIN relative_strength USING (ticker, trade_date)
JOIN on_balance_volume USING (ticker, trade_date)
JOIN macd USING (ticker, trade_date)
QUALIFY row_no = max(row_no) OVER (PARTITION BY ticker)
