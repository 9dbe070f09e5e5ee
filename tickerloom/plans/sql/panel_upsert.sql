WITH incoming AS (
    SELECT * FROM downloaded_bars WHERE close_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY file_id DESC, line_no DESC) = 1
), merged AS (
    SELECT *, 'kept' AS merge_action FROM current_bars ANTI JOIN incoming USING (ticker, trade_date)
    UNION ALL BY NAME
    SELECT *, 'replaced' AS merge_action FROM incoming SEMI JOIN current_bars USING (ticker, trade_date)
    UNION ALL BY NAME
    SELECT *, 'inserted' AS merge_action FROM incoming ANTI JOIN current_bars USING (ticker, trade_date)
)
SELECT * FROM (
    SELECT ticker, trade_date,
           last_value(open_price IGNORE NULLS) OVER w AS open_price,
           last_value(high_price IGNORE NULLS) OVER w AS high_price,
           last_value(low_price IGNORE NULLS) OVER w AS low_price,
           last_value(close_price IGNORE NULLS) OVER w AS close_price,
           coalesce(volume, 0) AS volume, merge_action, file_id
    FROM merged
    WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS UNBOUNDED PRECEDING)
) WHERE close_price IS NOT NULL
