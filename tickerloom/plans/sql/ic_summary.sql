SELECT count(*) AS ic_days, avg(ic) AS mean_ic, avg((ic > 1e-12)::INTEGER) AS hit_rate,
       CASE WHEN mean_ic > 0.02 THEN 'adaptive_edge' WHEN mean_ic > 0
            THEN 'stable' ELSE 'regime_inversion' END AS verdict
FROM daily_ic
