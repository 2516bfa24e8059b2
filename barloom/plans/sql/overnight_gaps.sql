SELECT *, lag(date) OVER w AS previous_date, lag(day_close) OVER w AS previous_close,
    (day_open - previous_close) / nullif(previous_close, 0) * 100 AS gap_pct,
    (day_close - previous_close) / nullif(previous_close, 0) * 100 AS close_to_close_pct
FROM (
    SELECT symbol, date, arg_min(open, timestamp) AS day_open, arg_max(close, timestamp) AS day_close
    FROM equity_bars GROUP BY ALL
)
WINDOW w AS (PARTITION BY symbol ORDER BY date)
