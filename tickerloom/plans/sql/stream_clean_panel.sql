SELECT * REPLACE (coalesce(volume, 0) AS volume) FROM forward_fill WHERE close_price IS NOT NULL
