SELECT * EXCLUDE (line_no) FROM downloaded_bars
