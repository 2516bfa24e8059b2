WITH steps AS (
    SELECT symbol, date, ln(close / lag(close) OVER (PARTITION BY symbol, date ORDER BY timestamp)) AS step
    FROM equity_bars WHERE close > 0
), days AS (
    SELECT symbol, date, count(*) AS step_count, sum(step * step) AS variance
    FROM steps WHERE step IS NOT NULL GROUP BY ALL
)
SELECT symbol, date, step_count, 100 * sqrt(variance) AS realized_vol,
    CASE WHEN count(*) OVER w = 20 THEN 100 * sqrt(252 * avg(variance) OVER w) END AS annualized_20d
FROM days WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING)
