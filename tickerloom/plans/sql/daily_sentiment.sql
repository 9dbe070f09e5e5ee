SELECT news_date, sum(score::DECIMAL(18, 4))::DOUBLE / count(*) AS macro_sentiment, count(*) AS macro_news_volume
FROM headline_scores GROUP BY news_date
