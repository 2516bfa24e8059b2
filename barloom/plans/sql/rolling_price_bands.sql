SELECT symbol, timestamp, close, CASE WHEN count(*) OVER w = 20 THEN avg(close) OVER w END AS moving_average,
    moving_average + 2 * stddev_pop(close) OVER w AS upper_band,
    moving_average - 2 * stddev_pop(close) OVER w AS lower_band
FROM equity_bars WINDOW w AS (PARTITION BY symbol ORDER BY timestamp ROWS 19 PRECEDING)
