WITH merged AS (
    SELECT stage, trade_date, news_date
    FROM (SELECT 'clean_panel' AS stage, trade_date FROM clean_panel
          UNION ALL SELECT 'feature_matrix', trade_date FROM complete_rows)
    LEFT JOIN macro_sentiment ON news_date = trade_date
), sizes AS (
    SELECT 'clean_panel' AS stage, count(*) AS rows_before FROM clean_panel
    UNION ALL SELECT 'feature_matrix', count(*) FROM complete_rows
)
SELECT stage, rows_before, count(trade_date) AS rows_after, rows_before = rows_after AS is_stable,
       count(trade_date) - count(news_date) AS missing_rows,
       100 - 100 * missing_rows / nullif(rows_after, 0) AS match_rate, coalesce(match_rate < 80, false) AS low_match
FROM sizes LEFT JOIN merged USING (stage) GROUP BY stage, rows_before
