WITH rates AS (
    SELECT trade_date,
           100000 * lag(strategy_equity, 1, 1) OVER w
               * coalesce((exp(strategy_return) - 1) / nullif(ln(exp(strategy_return)), 0), 1) AS strategy_rate,
           100000 * lag(benchmark_equity, 1, 1) OVER w
               * coalesce((exp(benchmark_return) - 1) / nullif(ln(exp(benchmark_return)), 0), 1) AS benchmark_rate
    FROM backtest_portfolio WINDOW w AS (ORDER BY trade_date)
), earned AS (
    SELECT ticker, is_top_pick, strategy_rate * position_weight * target_fwd_return AS strategy,
           benchmark_rate * target_fwd_return / count(*) OVER (PARTITION BY trade_date) AS benchmark
    FROM scored_panel JOIN portfolio_positions USING (ticker, trade_date) JOIN rates USING (trade_date)
)
SELECT ticker, count(*) AS scored_days, count(*) FILTER (is_top_pick) AS held_days, sum(strategy) AS strategy_pnl,
       sum(benchmark) AS benchmark_pnl, sum(strategy) - sum(benchmark) AS dollar_alpha
FROM earned GROUP BY ticker
