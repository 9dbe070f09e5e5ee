SELECT trade_date, strategy_equity * 100000 AS strategy_value, benchmark_equity * 100000 AS benchmark_value,
       regexp_replace(printf('%.2f', strategy_return * 100), '0$', '') || '%' AS strategy_return_text,
       regexp_replace(printf('%.2f', benchmark_return * 100), '0$', '') || '%' AS benchmark_return_text,
       format('${:,.2f}', strategy_value) AS strategy_value_text,
       format('${:,.2f}', benchmark_value) AS benchmark_value_text
FROM backtest_portfolio
