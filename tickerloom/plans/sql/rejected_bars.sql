SELECT *, CASE WHEN ticker IS NULL THEN 'no_ticker' ELSE 'unreadable_date' END AS reason
FROM raw_bars WHERE bar_id IN (SELECT bar_id FROM dated_bars WHERE ticker IS NULL OR trade_date IS NULL)
