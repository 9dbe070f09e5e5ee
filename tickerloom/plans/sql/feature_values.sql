-- The model features in long form.
SELECT * FROM (SELECT * REPLACE (macro_news_volume::DOUBLE AS macro_news_volume) FROM select_features)
UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (ticker, trade_date, target))))
