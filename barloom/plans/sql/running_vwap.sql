SELECT symbol, timestamp, sum(volume) OVER w::BIGINT AS cum_volume,
    sum((high + low + close) / 3 * volume) OVER w / nullif(cum_volume, 0) AS vwap,
    max(high) OVER w AS day_high, min(low) OVER w AS day_low
FROM equity_bars WINDOW w AS (PARTITION BY symbol, date ORDER BY timestamp)
