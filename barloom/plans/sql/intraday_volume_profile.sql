WITH slots AS (
    SELECT symbol, (hour(timestamp) * 60 + minute(timestamp) - 555) // 15 AS slot,
        sum(volume) AS total, median(volume::DOUBLE) AS median_bar_volume
    FROM equity_bars WHERE timestamp::TIME >= '09:15' AND timestamp::TIME < '15:30' GROUP BY ALL
), grid AS (
    SELECT symbol, unnest(range(25)) AS slot FROM (SELECT DISTINCT symbol FROM slots)
)
SELECT symbol, slot::INT AS slot, coalesce(total, 0)::BIGINT AS volume,
    volume / nullif(sum(total) OVER (PARTITION BY symbol), 0) AS volume_share, median_bar_volume
FROM grid LEFT JOIN slots USING (symbol, slot)
