WITH grouped AS (
    SELECT *, (5 * (daily_rank - 1) // count(*) OVER (PARTITION BY trade_date) + 1)::INTEGER AS quintile
    FROM scored_panel JOIN portfolio_positions USING (ticker, trade_date)
    WHERE prediction IS NOT NULL QUALIFY count(*) OVER (PARTITION BY trade_date) >= 5
)
SELECT trade_date, quintile, count(*) AS ticker_count, avg(prediction) AS mean_prediction,
       avg(target_fwd_return) AS mean_fwd_return,
       exp(sum(avg(target_fwd_return)) OVER (PARTITION BY quintile ORDER BY trade_date)) AS equity
FROM grouped GROUP BY trade_date, quintile
