SELECT pooled, ticker, n AS return_count, mean AS mean_return, std AS std_return, lo AS min_return, hi AS max_return,
       CASE WHEN lo < hi THEN avg((x - mean) ^ 3) / avg((x - mean) ^ 2) ^ 1.5 END AS skewness,
       CASE WHEN lo < hi THEN avg((x - mean) ^ 4) / avg((x - mean) ^ 2) ^ 2 - 3 END AS excess_kurtosis,
       CASE WHEN lo < hi THEN avg((abs(x - mean) > 3 * std)::INTEGER) END AS tail_share
FROM grouped_returns GROUP BY pooled, ticker, n, mean, std, lo, hi
