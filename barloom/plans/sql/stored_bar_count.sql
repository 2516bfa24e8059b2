SELECT symbol, count(*) AS stored_count FROM equity_bars GROUP BY symbol
