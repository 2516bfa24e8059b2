SELECT symbol, instrument_token, exchange, timestamp, open, high, low, close, volume
FROM (
    SELECT * FROM first_listed_candles WHERE timestamp::DATE BETWEEN '2026-02-20' AND '2026-03-31'
    UNION ALL BY NAME
    SELECT * FROM equity_bars
)
QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY candle_seq DESC NULLS LAST) = 1
