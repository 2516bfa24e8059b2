SELECT * EXCLUDE (ingest_seq, load_id, date) FROM equity_bars
