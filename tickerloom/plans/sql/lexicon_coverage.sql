SELECT token, count(*) AS occurrences, count(DISTINCT headline_id) AS headline_count,
       count(DISTINCT news_date) AS day_count, valence
FROM headline_words LEFT JOIN sentiment_lexicon USING (token) GROUP BY token, valence
