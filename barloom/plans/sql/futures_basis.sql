SELECT f.symbol, expiry, f.timestamp, f.close AS futures_close, s.timestamp AS spot_timestamp, s.close AS spot_close,
    (f.close - s.close) / nullif(s.close, 0) * 100 AS basis_pct,
    CASE WHEN expiry > f.date THEN basis_pct * 365 / (expiry - f.date) END AS annualized_pct
FROM futures_bars f
ASOF LEFT JOIN equity_bars s ON f.symbol = s.symbol AND f.date = s.date AND f.timestamp >= s.timestamp
