SELECT * EXCLUDE (open_price, high_price, low_price, close_price, volume, log_return, target_fwd_return, target),
       price_to_sma_20 + volatility_14d + rsi_14 + return_lag1 + return_lag2 + return_lag3
           + obv_signal + macd_histogram + bb_width + cross_sectional_z IS NOT NULL AS is_complete,
       trade_date = max(trade_date) OVER () AS is_current
FROM feature_rows QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker)
