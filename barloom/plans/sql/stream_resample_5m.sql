SELECT symbol, time_bucket(INTERVAL 5 MINUTE, timestamp) AS bucket_start,
    arg_min(open, timestamp) AS open, max(high) AS high, min(low) AS low, arg_max(close, timestamp) AS close,
    sum(volume)::BIGINT AS volume, count(*) AS bar_count
FROM equity_bars GROUP BY ALL
