WITH rolled AS (SELECT s.*, d.trade_date FROM headline_scores s ASOF JOIN panel_days d ON s.news_date <= d.trade_date)
SELECT trade_date, count(score) AS headline_count, count(*) FILTER (news_date < trade_date) AS rolled_count,
       coalesce(avg(score), 0) AS sentiment
FROM panel_days LEFT JOIN rolled USING (trade_date) GROUP BY trade_date
