-- Every clean row with its label and technical features, complete or not.
SELECT p.*, r.log_return, r.target_fwd_return, target, price_to_sma_20, volatility_14d, rsi_14,
       return_lag1, return_lag2, return_lag3, obv_signal, macd_histogram, bb_width, z.cross_sectional_z
FROM clean_panel p
JOIN log_returns r USING (ticker, trade_date)
JOIN rank_target USING (ticker, trade_date)
JOIN bollinger_bands USING (ticker, trade_date)
JOIN rolling_volatility USING (ticker, trade_date)
JOIN relative_strength USING (ticker, trade_date)
JOIN on_balance_volume USING (ticker, trade_date)
JOIN macd USING (ticker, trade_date)
JOIN cross_sectional_z z USING (ticker, trade_date)
