SELECT ticker, trade_date, target_fwd_return,
       CASE WHEN target_fwd_return IS NOT NULL THEN
           avg(place) OVER (PARTITION BY trade_date, target_fwd_return)
           / count(target_fwd_return) OVER (PARTITION BY trade_date) - 0.5
       END AS target
FROM (SELECT *, row_number() OVER (PARTITION BY trade_date ORDER BY target_fwd_return NULLS LAST) AS place
FROM log_returns)
