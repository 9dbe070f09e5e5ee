-- The dated lines of the listed tickers' downloads, each field bound by its file's own header.
WITH files AS (
    SELECT file_id, ticker, string_split(replace(csv_text, chr(13), ''), chr(10)) AS lines
    FROM bar_files WHERE ticker IN (SELECT ticker FROM watchlists)
), lines AS (
    SELECT file_id, ticker, string_split(lines[1], ',') AS header,
           unnest(range(len(lines))) AS line_no, string_split(unnest(lines), ',') AS fields
    FROM files
), numbers AS (
    SELECT file_id, ticker, line_no,
           CASE WHEN regexp_matches(fields[1], '^\d{4}-\d{2}-\d{2}')
                THEN TRY_CAST(fields[1][1:10] AS DATE) END AS trade_date,
           list_transform(
               list_transform(['Open', 'High', 'Low', 'Close', 'Volume'],
                              lambda name: TRY_CAST(fields[list_position(header, name)] AS DOUBLE)),
               lambda x: CASE WHEN isfinite(x) THEN x END) AS v
    FROM lines WHERE line_no > 0
)
SELECT file_id, ticker, trade_date, v[1] AS open_price, v[2] AS high_price, v[3] AS low_price, v[4] AS close_price,
       CASE WHEN v[5] = floor(v[5]) THEN TRY_CAST(v[5] AS BIGINT) END AS volume, line_no
FROM numbers WHERE trade_date >= DATE '2020-01-01' AND trade_date < DATE '2025-01-01'
