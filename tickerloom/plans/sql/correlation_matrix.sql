WITH tickers AS (SELECT DISTINCT ticker FROM study_returns), shared AS (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS days,
           CASE WHEN min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
                THEN corr(a.log_return, b.log_return) END AS correlation
    FROM study_returns a JOIN study_returns b USING (trade_date) WHERE a.ticker <= b.ticker GROUP BY 1, 2
)
SELECT ticker_a, ticker_b, coalesce(days, 0) AS shared_days, correlation
FROM (SELECT a.ticker AS ticker_a, b.ticker AS ticker_b FROM tickers a JOIN tickers b ON a.ticker <= b.ticker)
LEFT JOIN shared USING (ticker_a, ticker_b)
