SELECT ticker, trade_date, close_price, coalesce(s.macro_sentiment, 0) AS macro_sentiment,
       coalesce(macro_news_volume, 0) AS macro_news_volume, coalesce(macro_sentiment_3d, 0) AS macro_sentiment_3d,
       news_date IS NOT NULL AS has_news
FROM clean_panel LEFT JOIN macro_sentiment s ON news_date = trade_date
