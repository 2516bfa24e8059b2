WITH bars AS (
    SELECT * FROM equity_1min
    QUALIFY row_number() OVER (PARTITION BY exchange, symbol, timestamp ORDER BY ingest_seq DESC) = 1
)
SELECT symbol, timestamp, n.close AS nse_close, b.close AS bse_close,
    (b.close - n.close) / nullif(n.close, 0) * 100 AS spread_pct,
    CASE WHEN n.ingest_seq > b.ingest_seq THEN 'NSE' ELSE 'BSE' END AS winner
FROM bars n JOIN bars b USING (symbol, timestamp) WHERE n.exchange = 'NSE' AND b.exchange = 'BSE'
