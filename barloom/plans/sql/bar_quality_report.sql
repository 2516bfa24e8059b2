SELECT symbol, strftime(timestamp, '%Y%m')::INT AS yyyymm, count(*) AS bar_count,
    count(*) FILTER (high < open OR high < close OR high < low OR low > open OR low > close) AS bad_range,
    count(*) FILTER (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0) AS nonpositive_price,
    count(*) FILTER (volume = 0) AS zero_volume,
    count(*) FILTER (timestamp::TIME < '09:15' OR timestamp::TIME >= '15:30') AS off_session,
    count(*) FILTER (timestamp <> date_trunc('minute', timestamp)) AS off_minute
FROM equity_bars GROUP BY ALL
