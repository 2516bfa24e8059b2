SELECT symbol, date, timestamp AS alert_at, open_price, close,
    (close - open_price) / nullif(open_price, 0) * 100 AS move_pct
FROM equity_bars JOIN equity_days USING (symbol, date)
WHERE open_price > 0 AND abs(move_pct) >= 3
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY timestamp) = 1
