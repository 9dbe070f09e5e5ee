SELECT point_no, lo + (hi - lo) * (1.1 * point_no / 99 - 0.05) AS grid_return,
       exp(-0.5 * ((grid_return - mean) / std) ^ 2) / (std * sqrt(2 * pi())) AS density,
       mean AS mean_return, std AS std_return
FROM (SELECT *, unnest(range(100))::INTEGER AS point_no
      FROM (SELECT DISTINCT lo, hi, mean, std FROM grouped_returns WHERE pooled AND lo < hi))
