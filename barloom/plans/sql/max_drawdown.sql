WITH bars AS (
    SELECT symbol, timestamp, close, max(close) OVER (PARTITION BY symbol ORDER BY timestamp) AS peak,
        (peak - close) / peak * 100 AS drawdown
    FROM equity_bars WHERE close > 0
), troughs AS (
    SELECT * FROM bars QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, timestamp) = 1
)
SELECT symbol, t.drawdown AS max_drawdown,
    min(b.timestamp) FILTER (t.drawdown > 0 AND b.close = t.peak) AS peak_at,
    CASE WHEN t.drawdown > 0 THEN t.timestamp END AS trough_at,
    min(b.timestamp) FILTER (t.drawdown > 0 AND b.close >= t.peak AND b.timestamp > t.timestamp) AS recovered_at
FROM troughs t JOIN bars b USING (symbol) GROUP BY symbol, t.drawdown, t.timestamp
