SELECT * EXCLUDE (exchange) FROM first_listed_candles
