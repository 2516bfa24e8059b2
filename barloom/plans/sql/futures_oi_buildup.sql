SELECT *, close - lag(close) OVER w AS price_change, oi - lag(oi) OVER w AS oi_change,
    CASE WHEN price_change > 0 AND oi_change > 0 THEN 'long_buildup'
        WHEN price_change < 0 AND oi_change > 0 THEN 'short_buildup'
        WHEN price_change > 0 AND oi_change < 0 THEN 'short_covering'
        WHEN price_change < 0 AND oi_change < 0 THEN 'long_unwinding'
        WHEN price_change IS NOT NULL THEN 'flat'
    END AS buildup,
    oi / nullif(sum(oi) OVER (PARTITION BY symbol, date), 0) AS oi_share
FROM futures_days WINDOW w AS (PARTITION BY symbol, expiry ORDER BY date)
