SELECT 'strategy' AS side, trade_date, strategy_return AS r FROM backtest_portfolio
UNION ALL SELECT 'benchmark', trade_date, benchmark_return FROM backtest_portfolio
