SELECT * FROM macro_sentiment JOIN (
    SELECT news_date, count(*) FILTER (received_at::DATE > news_date + 1) AS late_headlines
    FROM clean_headlines JOIN headlines USING (headline_id) GROUP BY news_date
) USING (news_date)
