SELECT headline_id, news_date, title FROM dated_headlines
WHERE title <> '' AND news_date BETWEEN DATE '2020-01-31' AND DATE '2024-12-30'
