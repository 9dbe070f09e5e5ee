SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 12) DESC, peer)::INTEGER AS peer_rank,
       peer, shared_days, correlation
FROM comparable_tickers QUALIFY peer_rank <= 5
