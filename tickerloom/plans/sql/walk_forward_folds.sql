SELECT fold,
       min(trade_date) FILTER (fold_role = 'train') AS train_start,
       max(trade_date) FILTER (fold_role = 'train') AS train_end,
       min(trade_date) FILTER (fold_role = 'test') AS test_start,
       max(trade_date) FILTER (fold_role = 'test') AS test_end,
       (sum(ticker_count) FILTER (fold_role = 'train'))::BIGINT AS train_rows,
       (sum(ticker_count) FILTER (fold_role = 'test'))::BIGINT AS test_rows
FROM fold_days GROUP BY fold
