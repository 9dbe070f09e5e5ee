-- Every clean row with all 26 columns, complete or not.
SELECT ticker, trade_date, open_price, high_price, low_price, t.close_price, volume,
       macro_sentiment, macro_news_volume, macro_sentiment_3d, log_return, target_fwd_return, target,
       price_to_sma_20, volatility_14d, rsi_14, return_lag1, return_lag2, return_lag3,
       obv_signal, macd_histogram, bb_width, cross_sectional_z,
       macro_sentiment * volatility_14d AS sentiment_x_vol,
       macro_sentiment * cross_sectional_z AS sentiment_x_zscore,
       macro_sentiment * price_to_sma_20 AS sentiment_x_sma
FROM technical_rows t JOIN attach_sentiment USING (ticker, trade_date)
