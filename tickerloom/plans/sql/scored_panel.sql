WITH newest AS (
    SELECT * FROM model_scores QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY score_id DESC) = 1
)
SELECT ticker, trade_date, CASE WHEN isfinite(prediction) THEN prediction END AS prediction,
       volatility_14d, target_fwd_return, target
FROM newest JOIN rolling_volatility USING (ticker, trade_date) JOIN rank_target USING (ticker, trade_date)
WHERE volatility_14d IS NOT NULL AND target_fwd_return IS NOT NULL
