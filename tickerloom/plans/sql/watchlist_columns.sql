SELECT list_id, (row_number() OVER (PARTITION BY list_id ORDER BY ticker) - 1)::INTEGER AS column_no, ticker,
       count(*) OVER (PARTITION BY list_id)::INTEGER AS column_count
FROM (SELECT DISTINCT list_id, ticker FROM listed_returns)
