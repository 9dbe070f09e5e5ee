WITH members AS (SELECT DISTINCT list_id, ticker FROM listed_returns), pairs AS (
    SELECT a.list_id, ticker_a, ticker_b, correlation
    FROM correlation_matrix JOIN members a ON a.ticker = ticker_a
    JOIN members b ON b.ticker = ticker_b AND b.list_id = a.list_id WHERE ticker_a < ticker_b
), ends AS (
    SELECT list_id, false AS pooled, unnest([ticker_a, ticker_b]) AS ticker, correlation FROM pairs
    UNION ALL SELECT list_id, true, '*', correlation FROM pairs
), described AS (
    SELECT *, avg(x) OVER w AS mean, stddev_samp(x) OVER w AS std,
           count(DISTINCT trade_date) OVER (PARTITION BY list_id) AS days
    FROM (SELECT list_id, false AS pooled, ticker, ticker AS member, trade_date, log_return AS x FROM listed_returns
          UNION ALL SELECT list_id, true, '*', ticker, trade_date, log_return FROM listed_returns)
    WINDOW w AS (PARTITION BY list_id, pooled, ticker)
)
SELECT * FROM (
    SELECT list_id, pooled, ticker, count(*) AS return_count, mean AS mean_return, std AS std_return,
           CASE WHEN min(x) < max(x) THEN avg((x - mean) ^ 4) / avg((x - mean) ^ 2) ^ 2 - 3 END AS excess_kurtosis,
           CASE WHEN min(x) < max(x) THEN avg((abs(x - mean) > 3 * std)::INTEGER) END AS tail_share,
           days * count(DISTINCT member) - count(*) AS empty_cells
    FROM described GROUP BY list_id, pooled, ticker, mean, std, days
)
LEFT JOIN (SELECT list_id, pooled, ticker, avg(correlation) AS mean_correlation FROM ends GROUP BY ALL)
USING (list_id, pooled, ticker)
