WITH figures AS (
    SELECT side, sortino, unnest(['total_return', 'cagr', 'volatility', 'sharpe', 'sortino', 'pnl']) AS metric,
           unnest([total_return, cagr, volatility, sharpe, sortino, pnl]) AS value
    FROM performance_report
)
SELECT metric, s.value AS strategy, b.value AS benchmark, s.value - b.value AS delta,
       coalesce(s.sortino > b.sortino, false) AS strategy_wins
FROM figures s JOIN figures b USING (metric) WHERE s.side = 'strategy' AND b.side = 'benchmark'
