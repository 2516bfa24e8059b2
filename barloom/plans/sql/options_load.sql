WITH contracts AS (
    SELECT instrument_token, exchange, name AS symbol, expiry,
        try_cast(strike::VARCHAR AS DECIMAL(10, 2)) AS strike, instrument_type AS opt_type
    FROM token_instruments WHERE instrument_type IN ('CE', 'PE')
)
SELECT exchange, symbol, instrument_token, expiry, strike, opt_type, timestamp, open, high, low, close, volume, oi
FROM (
    SELECT * EXCLUDE (date) FROM valid_candles JOIN contracts USING (instrument_token)
    WHERE oi >= 0 AND exchange IS NOT NULL AND symbol IS NOT NULL AND expiry IS NOT NULL AND strike IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM option_bars
)
QUALIFY row_number() OVER (
    PARTITION BY exchange, symbol, expiry, strike, opt_type, timestamp ORDER BY candle_seq DESC NULLS LAST
) = 1
