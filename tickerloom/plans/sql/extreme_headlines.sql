WITH stories AS (
    SELECT news_date, title, score, CASE WHEN score > 0 THEN 'positive' ELSE 'negative' END AS side,
           min(headline_id) AS headline_id, count(*) AS copies
    FROM clean_headlines JOIN headline_scores USING (headline_id, news_date) WHERE score <> 0 GROUP BY ALL
)
SELECT news_date, side,
       row_number() OVER (PARTITION BY news_date, side ORDER BY abs(score) DESC, headline_id)::INTEGER AS story_rank,
       headline_id, title, score, copies
FROM stories QUALIFY story_rank <= 3
