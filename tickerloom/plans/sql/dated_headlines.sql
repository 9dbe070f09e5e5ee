SELECT *, CASE WHEN regexp_matches(date_text, '^\d{4}-\d{2}-\d{2}')
     THEN TRY_CAST(date_text[1:10] AS DATE) END AS news_date
FROM headlines
