SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY trade_date)::INTEGER AS row_no,
       trade_date, close_price, macro_sentiment
FROM feature_matrix QUALIFY row_no <= 3
