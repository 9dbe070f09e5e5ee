WITH bins AS (
    SELECT pooled, ticker, n, CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS origin,
           CASE WHEN lo = hi THEN 1 ELSE hi - lo END / 100 AS width, unnest(range(100))::INTEGER AS bin_no
    FROM (SELECT DISTINCT pooled, ticker, n, lo, hi FROM grouped_returns)
), counts AS (
    SELECT pooled, ticker, CASE WHEN lo = hi
         THEN 50 ELSE least(floor(100 * ((x - lo) / (hi - lo))), 99) END::INTEGER AS bin_no,
           count(*) AS found
    FROM grouped_returns GROUP BY ALL
)
SELECT pooled, ticker, bin_no, origin + bin_no * width AS bin_start, bin_start + width AS bin_end,
       coalesce(found, 0) AS return_count, return_count / (n * width) AS density
FROM bins LEFT JOIN counts USING (pooled, ticker, bin_no)
