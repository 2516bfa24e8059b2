SELECT DISTINCT instrument_token, date, open, high, low, close, volume, oi FROM candles
