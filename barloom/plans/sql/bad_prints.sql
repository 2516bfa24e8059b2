SELECT symbol, timestamp, close, median(close) OVER w AS local_median, count(close) OVER w::INT AS neighbours
FROM equity_bars
WINDOW w AS (PARTITION BY symbol, date ORDER BY timestamp ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW)
QUALIFY neighbours >= 4 AND local_median > 0 AND abs(close - local_median) > 0.2 * local_median
