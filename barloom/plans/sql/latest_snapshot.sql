SELECT symbol, date, open_price, close_price, daily_return, industry
FROM equity_days LEFT JOIN broad USING (symbol)
WHERE date = (SELECT max(date) FROM equity_days)
