WITH files AS (
    SELECT ticker, count(*) AS file_count,
           count(*) FILTER (file_id NOT IN (SELECT file_id FROM collect_raw_panel)) AS empty_files
    FROM bar_files GROUP BY ticker
), bars AS (
    SELECT ticker, count(*) AS row_count, count(DISTINCT trade_date) AS day_count,
           min(trade_date) AS first_date, max(trade_date) AS last_date
    FROM collect_raw_panel GROUP BY ticker
)
SELECT ticker, coalesce(file_count, 0) AS file_count, coalesce(empty_files, 0) AS empty_files,
       coalesce(row_count, 0) AS row_count, coalesce(day_count, 0) AS day_count, first_date, last_date
FROM (SELECT DISTINCT ticker FROM watchlists WHERE ticker IS NOT NULL)
LEFT JOIN files USING (ticker) LEFT JOIN bars USING (ticker)
