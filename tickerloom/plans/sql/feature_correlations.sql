WITH pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.value AS x, b.value AS y
    FROM feature_values a JOIN feature_values b USING (ticker, trade_date) WHERE a.feature < b.feature
)
SELECT feature_a, feature_b, count(x) AS row_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM (SELECT a.feature AS feature_a, b.feature AS feature_b
      FROM feature_names a JOIN feature_names b ON a.feature < b.feature)
LEFT JOIN pairs USING (feature_a, feature_b) GROUP BY 1, 2
