SELECT * FROM technical_rows WHERE COLUMNS(*) IS NOT NULL
