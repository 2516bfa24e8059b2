WITH requests AS (
    SELECT request_id, symbol, exchange, minutes, try_cast(from_date AS DATE) AS first_date,
        if(coalesce(to_date, '') = '', requested_at::DATE, try_cast(to_date AS DATE)) AS last_date
    FROM fetch_requests JOIN (
        VALUES ('minute', 1), ('3minute', 3), ('5minute', 5), ('10minute', 10), ('15minute', 15), ('30minute', 30),
            ('60minute', 60), ('hour', 60), ('day', 1440)
    ) AS widths (bar_interval, minutes) USING (bar_interval)
    WHERE regexp_full_match(from_date, '\d{4}-\d{2}-\d{2}') AND from_date >= '0001'
        AND regexp_full_match(coalesce(to_date, ''), '(\d{4}-\d{2}-\d{2})?')
)
SELECT request_id,
    time_bucket(to_minutes(minutes), timestamp, if(minutes = 1440, '2000-01-03', '2000-01-03 09:15')::TIMESTAMP)
        AS bucket_start,
    arg_min(open, timestamp) AS open, max(high) AS high, min(low) AS low, arg_max(close, timestamp) AS close,
    sum(volume)::BIGINT AS volume, count(*) AS bar_count
FROM requests JOIN equity_bars USING (symbol, exchange) WHERE date BETWEEN first_date AND last_date GROUP BY ALL
