SELECT CASE sign(round(macro_sentiment, 9)) WHEN 1 THEN 'good' WHEN -1 THEN 'bad' ELSE 'neutral' END AS regime,
       CASE WHEN round(cross_sectional_z, 9) > 1 THEN 'winner' WHEN round(cross_sectional_z, 9) < -1 THEN 'loser'
            ELSE 'middle' END AS move,
       count(*) AS row_count, count(DISTINCT trade_date) AS day_count, avg(target_fwd_return) AS mean_fwd_return,
       avg(target) AS mean_target, avg((target_fwd_return > 0)::INTEGER) AS up_share
FROM feature_matrix GROUP BY 1, 2
