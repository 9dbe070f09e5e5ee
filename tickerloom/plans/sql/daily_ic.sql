WITH ranked AS (
    SELECT trade_date,
           rank() OVER (PARTITION BY trade_date ORDER BY prediction)
               + count(*) OVER (PARTITION BY trade_date, prediction) / 2 AS a,
           rank() OVER (PARTITION BY trade_date ORDER BY target)
               + count(*) OVER (PARTITION BY trade_date, target) / 2 AS b
    FROM scored_panel WHERE prediction IS NOT NULL
)
SELECT trade_date, count(*) AS pair_count, corr(a, b) AS ic
FROM ranked GROUP BY trade_date HAVING min(a) < max(a) AND min(b) < max(b)
