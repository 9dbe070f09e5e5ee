SELECT pooled, ticker, point_no, grid_return,
       avg(exp(-0.5 * ((grid_return - x) / h) ^ 2) / (h * sqrt(2 * pi()))) AS density
FROM (
    SELECT *, lo + (hi - lo) * point_no / 199 AS grid_return, std * pow(n, -0.2) AS h
    FROM (SELECT *, unnest(range(200))::INTEGER AS point_no FROM grouped_returns WHERE lo < hi)
)
GROUP BY ALL
