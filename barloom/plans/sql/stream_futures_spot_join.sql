SELECT symbol, expiry, timestamp, f.close AS futures_close, s.close AS spot_close,
    (f.close - s.close) / nullif(s.close, 0) * 100 AS basis_pct
FROM futures_bars f JOIN equity_bars s USING (symbol, timestamp)
