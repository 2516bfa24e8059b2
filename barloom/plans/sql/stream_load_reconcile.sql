WITH contracts AS (
    SELECT instrument_token, name AS symbol,
        if(instrument_type = 'FUT', 'futures_1min', 'options_1min') AS table_name,
        if(instrument_type = 'FUT', [expiry::VARCHAR],
            [expiry::VARCHAR, exchange, try_cast(strike::VARCHAR AS DECIMAL(10, 2))::VARCHAR, instrument_type]) AS terms
    FROM token_instruments WHERE instrument_type IN ('FUT', 'CE', 'PE') AND name IS NOT NULL
), loaded AS (
    SELECT 'equity_1min' AS table_name, symbol, []::VARCHAR[] AS terms, timestamp, volume, candle_seq,
        [open, high, low, close] AS prices, 0 AS oi
    FROM listed_candles
    UNION ALL
    SELECT table_name, symbol, terms, timestamp, volume, candle_seq, [open, high, low, close], oi
    FROM valid_candles JOIN contracts USING (instrument_token) WHERE oi >= 0 AND list_count(terms) = len(terms)
), stored AS (
    SELECT 'equity_1min' AS table_name, symbol, []::VARCHAR[] AS terms, timestamp, volume FROM equity_bars
    UNION ALL
    SELECT 'futures_1min', symbol, [expiry::VARCHAR], timestamp, volume FROM futures_bars
    UNION ALL
    SELECT 'options_1min', symbol, [expiry::VARCHAR, exchange, strike::VARCHAR, opt_type], timestamp, volume
    FROM option_bars
), bars AS (
    SELECT table_name, symbol, terms, timestamp, arg_max(volume, candle_seq) AS volume FROM loaded GROUP BY ALL
    UNION ALL
    SELECT * FROM stored ANTI JOIN loaded USING (table_name, symbol, terms, timestamp)
), batches AS (
    SELECT table_name, symbol, count(DISTINCT (terms, timestamp, prices, volume, oi)) AS batch_count,
        min(timestamp)::DATE AS first_date, max(timestamp)::DATE AS last_date
    FROM loaded GROUP BY ALL
)
SELECT table_name, symbol, batch_count, count(*) AS stored_count, sum(volume)::BIGINT AS stored_volume,
    batch_count <> count(*) AS mismatch
FROM batches JOIN bars USING (table_name, symbol) WHERE timestamp::DATE BETWEEN first_date AND last_date
GROUP BY table_name, symbol, batch_count
