SELECT * FROM (SELECT DISTINCT list_id, ticker FROM watchlists) JOIN study_returns USING (ticker)
