WITH RECURSIVE links AS (
    SELECT ticker, peer FROM comparable_tickers WHERE correlation >= 0.7
), reached(ticker, other) AS (
    SELECT DISTINCT ticker_a, ticker_a FROM correlation_matrix
    UNION
    SELECT r.ticker, l.peer FROM reached r JOIN links l ON l.ticker = r.other
)
SELECT ticker, cluster_label, count(*) OVER (PARTITION BY cluster_label) AS cluster_size, coalesce(own, 0) AS link_count
FROM (SELECT ticker, min(other) AS cluster_label FROM reached GROUP BY ticker)
LEFT JOIN (SELECT ticker, count(*) AS own FROM links GROUP BY ticker) USING (ticker)
