WITH marks AS (
    SELECT symbol, date, unnest(generate_series(date + TIME '09:20', date + TIME '15:30', INTERVAL 5 MINUTE)) AS mark
    FROM equity_days
)
SELECT m.symbol, mark, close, timestamp AS source_timestamp
FROM marks m ASOF LEFT JOIN equity_bars b ON m.symbol = b.symbol AND m.date = b.date AND m.mark > b.timestamp
