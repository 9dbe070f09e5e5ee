SELECT trade_date, daily_rank, ticker, prediction, position_weight
FROM portfolio_positions JOIN scored_panel USING (ticker, trade_date) WHERE is_top_pick
