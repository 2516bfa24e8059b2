SELECT candle_seq AS ingest_seq, l.* EXCLUDE (candle_seq) FROM listed_candles l JOIN candles USING (candle_seq)
