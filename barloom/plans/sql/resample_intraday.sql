SELECT w.width, symbol, time_bucket(to_minutes(w.minutes), timestamp, TIMESTAMP '2000-01-03 09:15:00') AS bucket_start,
    arg_min(open, timestamp) AS open, max(high) AS high, min(low) AS low, arg_max(close, timestamp) AS close,
    sum(volume)::BIGINT AS volume, count(*) AS bar_count
FROM (
    SELECT *, unnest(['m', '3m', '5m', '10m', '15m', '30m', 'h', '4h']) AS width,
        unnest([1, 3, 5, 10, 15, 30, 60, 240]) AS minutes
    FROM equity_bars
) w
GROUP BY ALL
