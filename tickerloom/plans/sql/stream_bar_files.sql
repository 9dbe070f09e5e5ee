SELECT * FROM collect_raw_panel
