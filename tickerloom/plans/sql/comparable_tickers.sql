-- Both directions of every pair of different tickers with a correlation over at least 60 days.
SELECT unnest([ticker_a, ticker_b]) AS ticker, unnest([ticker_b, ticker_a]) AS peer, shared_days, correlation
FROM correlation_matrix WHERE ticker_a <> ticker_b AND shared_days >= 60 AND correlation IS NOT NULL
