SELECT symbol, instrument_token, expiry, timestamp, open, high, low, close, volume, oi
FROM (
    SELECT name AS symbol, expiry, c.* EXCLUDE (date)
    FROM valid_candles c JOIN token_instruments USING (instrument_token)
    WHERE oi >= 0 AND instrument_type = 'FUT' AND name IS NOT NULL AND expiry IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM futures_bars
)
QUALIFY row_number() OVER (PARTITION BY symbol, expiry, timestamp ORDER BY candle_seq DESC NULLS LAST) = 1
