SELECT * EXCLUDE (candle_seq) FROM listed_candles
QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY candle_seq DESC) = 1
