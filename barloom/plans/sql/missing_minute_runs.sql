WITH session AS (
    SELECT symbol, unnest(generate_series(date + TIME '09:15', date + TIME '15:29', INTERVAL 1 MINUTE)) AS start
    FROM equity_days
), uncovered AS (
    SELECT * FROM session EXCEPT SELECT symbol, date_trunc('minute', timestamp) FROM equity_1min
)
SELECT symbol, min(start) AS gap_start, max(start) AS gap_end, count(*)::INT AS minutes
FROM (SELECT *, start - to_minutes(row_number() OVER (PARTITION BY symbol ORDER BY start)) AS run FROM uncovered)
GROUP BY symbol, run
