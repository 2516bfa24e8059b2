WITH moments AS (
    SELECT symbol, timestamp,
        timestamp > lag(timestamp) OVER (PARTITION BY symbol ORDER BY timestamp) + INTERVAL 5 MINUTE AS after_pause
    FROM equity_bars
)
SELECT symbol, min(timestamp) AS burst_start, max(timestamp) AS burst_end, count(*) AS bar_count
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY symbol ORDER BY timestamp) AS burst_no FROM moments)
GROUP BY symbol, burst_no
