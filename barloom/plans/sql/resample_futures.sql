SELECT symbol, expiry, time_bucket(INTERVAL 15 MINUTE, timestamp) AS bucket_start,
    arg_min(open, timestamp) AS open, max(high) AS high, min(low) AS low, arg_max(close, timestamp) AS close,
    sum(volume)::BIGINT AS volume, arg_max(oi, timestamp) AS oi, count(*) AS bar_count
FROM futures_bars GROUP BY ALL
