SELECT *, avg(macro_sentiment) OVER (ORDER BY news_date ROWS 2 PRECEDING) AS macro_sentiment_3d
FROM daily_sentiment QUALIFY row_number() OVER (ORDER BY news_date) > 2
