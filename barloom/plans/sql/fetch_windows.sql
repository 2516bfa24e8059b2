WITH typed AS (
    SELECT request_id, from_date, coalesce(nullif(to_date, ''), strftime(requested_at, '%Y-%m-%d')) AS to_date,
        CASE WHEN bar_interval = 'minute' THEN 30
            WHEN bar_interval IN ('3minute', '5minute', '10minute') THEN 90
            WHEN bar_interval IN ('15minute', '30minute') THEN 180
            WHEN bar_interval IN ('hour', '60minute') THEN 400
            WHEN bar_interval = 'day' THEN 2000
        END AS step
    FROM fetch_requests
), ranges AS (
    SELECT request_id, step, try_cast(from_date AS DATE) AS first_day, try_cast(to_date AS DATE) AS last_day
    FROM typed
    WHERE regexp_full_match(from_date, '\d{4}-\d{2}-\d{2}') AND regexp_full_match(to_date, '\d{4}-\d{2}-\d{2}')
        AND from_date >= '0001'
)
SELECT request_id, (skipped // step)::INT AS window_no, first_day + skipped::INT AS window_start,
    least(window_start + step, last_day) AS window_end
FROM (SELECT *, unnest(generate_series(0, last_day - first_day, step)) AS skipped FROM ranges)
