SELECT list_id, trade_year, count(*) AS pair_count, avg(correlation) AS mean_correlation,
       min(correlation) AS min_correlation, max(correlation) AS max_correlation
FROM (
    SELECT list_id, year(trade_date)::INTEGER AS trade_year, corr(a.log_return, b.log_return) AS correlation
    FROM listed_returns a JOIN listed_returns b USING (list_id, trade_date) WHERE a.ticker < b.ticker
    GROUP BY list_id, trade_year, a.ticker, b.ticker
    HAVING count(*) >= 20 AND min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
)
GROUP BY list_id, trade_year
