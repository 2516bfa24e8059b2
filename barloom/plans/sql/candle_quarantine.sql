SELECT candle_seq, instrument_token, date,
    CASE WHEN pos IS NULL THEN 'unknown_token'
        WHEN timestamp IS NULL THEN 'bad_date'
        WHEN NOT has_prices THEN 'bad_price'
        WHEN volume IS NULL OR volume < 0 THEN 'bad_volume'
        WHEN instrument_type IN ('FUT', 'CE', 'PE') AND (oi IS NULL OR oi < 0) THEN 'bad_oi'
    END AS reason
FROM checked_candles LEFT JOIN token_instruments USING (instrument_token)
WHERE reason IS NOT NULL
