SELECT coalesce(outlet, '') AS outlet, count(*) AS total_rows,
       count(*) FILTER (news_date IS NULL) AS bad_date,
       count(news_date) FILTER (coalesce(title, '') = '') AS no_title,
       count(*) FILTER (title <> '' AND news_date NOT BETWEEN DATE '2020-01-31' AND DATE '2024-12-30') AS out_of_period,
       count(*) FILTER (title <> '' AND news_date BETWEEN DATE '2020-01-31' AND DATE '2024-12-30') AS kept_rows
FROM dated_headlines GROUP BY 1
