-- The newest delivery of each ticker and day, unfilled.
SELECT * FROM dated_bars
WHERE ticker IS NOT NULL AND trade_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY bar_id DESC) = 1
