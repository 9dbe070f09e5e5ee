SELECT list_id, trade_date, count(*)::INTEGER AS column_count, list(log_return ORDER BY ticker) AS ticker_returns
FROM (SELECT DISTINCT list_id, ticker FROM listed_returns)
JOIN (SELECT DISTINCT list_id, trade_date FROM listed_returns) USING (list_id)
LEFT JOIN study_returns USING (ticker, trade_date)
GROUP BY list_id, trade_date
