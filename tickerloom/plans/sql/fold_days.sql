-- The calendar dates that each fold trains or tests on.
WITH offsets AS (
    SELECT ((day_index - 504) // 60)::INTEGER AS fold, day_index AS first_test, unnest(range(-504, 60)) AS step
    FROM trading_calendar WHERE day_index >= 504 AND (day_index - 504) % 60 = 0
)
SELECT fold, CASE WHEN step < 0 THEN 'train' ELSE 'test' END AS fold_role, trade_date, ticker_count
FROM offsets JOIN trading_calendar ON day_index = first_test + step WHERE step <> -1
