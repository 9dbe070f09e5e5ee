WITH ranked AS (
    SELECT *, CASE WHEN prediction IS NOT NULL
                   THEN row_number()
                       OVER (PARTITION BY trade_date ORDER BY prediction DESC NULLS LAST, ticker) END AS daily_rank
    FROM scored_panel
), sized AS (
    SELECT ticker, trade_date, daily_rank, coalesce(daily_rank <= 5, false) AS is_top_pick,
           CASE WHEN is_top_pick THEN 1 / (volatility_14d + 1e-6) ELSE 0 END AS inv_vol
    FROM ranked
)
SELECT *, coalesce(inv_vol / nullif(sum(inv_vol) OVER (PARTITION BY trade_date), 0), 0) AS position_weight FROM sized
