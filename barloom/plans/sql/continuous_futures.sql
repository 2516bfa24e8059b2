WITH expiries AS (
    SELECT *, lead(expiry) OVER (PARTITION BY symbol ORDER BY expiry) AS next_expiry
    FROM (SELECT DISTINCT symbol, expiry FROM futures_days)
), ratios AS (
    SELECT e.symbol, e.expiry, arg_max(later.close / own.close, own.date) AS ratio
    FROM expiries e
    JOIN futures_days own ON own.symbol = e.symbol AND own.expiry = e.expiry
    JOIN futures_days later ON later.symbol = e.symbol AND later.expiry = e.next_expiry AND later.date = own.date
    WHERE own.close > 0 AND later.close > 0 GROUP BY ALL
), front AS (
    SELECT *, max(expiry) OVER (PARTITION BY symbol) AS newest FROM futures_bars b
    WHERE expiry = (SELECT min(e.expiry) FROM expiries e WHERE e.symbol = b.symbol AND e.expiry >= b.date)
)
SELECT f.symbol, timestamp, f.expiry, close, close * coalesce(product(ratio), 1) AS adjusted_close
FROM front f LEFT JOIN ratios r ON r.symbol = f.symbol AND r.expiry >= f.expiry AND r.expiry < newest
GROUP BY f.symbol, timestamp, f.expiry, close
