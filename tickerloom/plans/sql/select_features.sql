SELECT ticker, trade_date, target,
       * EXCLUDE (ticker, trade_date, open_price, high_price, low_price, close_price, volume,
                  log_return, target_fwd_return, target)
FROM feature_matrix
