WITH days AS (
    SELECT * FROM equity_days WHERE open_price > 0 AND close_price > 0
)
SELECT d.symbol, d.date, p.date AS previous_date, p.close_price AS previous_close, d.open_price,
    greatest(round(d.open_price / p.close_price), 1) / greatest(round(p.close_price / d.open_price), 1) AS price_factor
FROM days d ASOF JOIN days p ON d.symbol = p.symbol AND d.date > p.date
WHERE price_factor <> 1 AND d.date - p.date <= 7
    AND d.open_price / (p.close_price * price_factor) BETWEEN 0.92 AND 1.08
    AND d.close_price / (p.open_price * price_factor) BETWEEN 0.76 AND 1.24
