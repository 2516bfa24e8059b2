SELECT symbol, instrument_token, exchange, timestamp, open, high, low, close, volume
FROM equity_bars SEMI JOIN narrow USING (symbol)
WHERE date BETWEEN '2024-01-01' AND '2024-12-31'
