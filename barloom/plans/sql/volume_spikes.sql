SELECT symbol, date, day_volume AS volume, median(day_volume::DOUBLE) OVER w AS usual_volume,
    day_volume / nullif(usual_volume, 0) AS ratio, daily_return
FROM equity_days
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w = 20 AND usual_volume > 0 AND day_volume > 3 * usual_volume
