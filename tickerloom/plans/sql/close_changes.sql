-- The clean panel with each row's number and the close before it.
SELECT *, row_number() OVER w AS row_no, lag(close_price) OVER w AS previous_close
FROM clean_panel WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
