SELECT ticker, count(*) AS clean_rows, least(count(*), 20) AS warm_up_rows, (count(*) > 20)::BIGINT AS unlabelled_rows,
       clean_rows - warm_up_rows - unlabelled_rows - count(target) AS undefined_rows, count(target) AS kept_rows,
       min(k.trade_date) AS first_kept, max(k.trade_date) AS last_kept
FROM clean_panel LEFT JOIN complete_rows k USING (ticker, trade_date) GROUP BY ticker
