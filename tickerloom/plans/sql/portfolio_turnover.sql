WITH days AS (
    SELECT trade_date, strategy_return, row_number() OVER (ORDER BY trade_date) AS day_no FROM backtest_portfolio
), held AS (
    SELECT ticker, day_no, position_weight FROM portfolio_positions JOIN days USING (trade_date) WHERE is_top_pick
), changes AS (
    SELECT day_no, n.position_weight AS held_now, o.position_weight AS held_before
    FROM held n FULL JOIN (SELECT * REPLACE (day_no + 1 AS day_no) FROM held) o USING (ticker, day_no)
), traded AS (
    SELECT trade_date, count(held_now) FILTER (held_before IS NULL) AS entries,
           count(held_before) FILTER (held_now IS NULL) AS exits,
           sum(abs(coalesce(held_now, 0) - coalesce(held_before, 0))) AS turnover,
           strategy_return - 0.001 * turnover AS net_return
    FROM days LEFT JOIN changes USING (day_no) GROUP BY trade_date, strategy_return
)
SELECT *, exp(sum(net_return) OVER (ORDER BY trade_date)) AS net_equity FROM traded
