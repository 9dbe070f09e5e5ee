SELECT *, exp(sum(strategy_return) OVER w) AS strategy_equity, exp(sum(benchmark_return) OVER w) AS benchmark_equity
FROM (
    SELECT trade_date, sum(position_weight * target_fwd_return) AS strategy_return,
           avg(target_fwd_return) AS benchmark_return
    FROM scored_panel JOIN portfolio_positions USING (ticker, trade_date) GROUP BY trade_date
)
WINDOW w AS (ORDER BY trade_date)
