WITH starts AS (
    SELECT * FROM equity_1min
    QUALIFY (open, high, low, close, volume)
        IS DISTINCT FROM lag((open, high, low, close, volume)) OVER (PARTITION BY symbol, timestamp ORDER BY ingest_seq)
)
SELECT symbol, timestamp, row_number() OVER w::INT AS version_no,
    ingest_seq AS valid_from_seq, lead(ingest_seq) OVER w AS valid_to_seq, load_id, open, high, low, close, volume
FROM starts
WINDOW w AS (PARTITION BY symbol, timestamp ORDER BY ingest_seq)
QUALIFY count(*) OVER (PARTITION BY symbol, timestamp) > 1
