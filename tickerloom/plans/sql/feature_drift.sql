WITH ranges AS (
    SELECT fold, feature, fold_role, avg(value) AS mean, stddev_samp(value) * (min(value) < max(value))::INTEGER AS std
    FROM feature_values JOIN fold_days USING (trade_date) GROUP BY ALL
)
SELECT fold, feature, a.mean AS train_mean, a.std AS train_std, b.mean AS test_mean, b.std AS test_std,
       (b.mean - a.mean) / nullif(a.std, 0) AS mean_shift
FROM ranges a JOIN ranges b USING (fold, feature) WHERE a.fold_role = 'train' AND b.fold_role = 'test'
