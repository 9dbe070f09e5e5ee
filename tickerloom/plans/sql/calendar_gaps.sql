WITH steps AS (
    SELECT ticker, day_no, close_price, lead(day_no) OVER w AS next_no, lead(close_price) OVER w AS next_close
    FROM clean_panel JOIN panel_days USING (trade_date)
    WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
)
SELECT ticker, a.trade_date AS gap_start, b.trade_date AS gap_end, next_no - s.day_no - 1 AS missing_days,
       close_price AS close_before, next_close AS close_after
FROM steps s JOIN panel_days a ON a.day_no = s.day_no + 1 JOIN panel_days b ON b.day_no = next_no - 1
WHERE next_no > s.day_no + 1
