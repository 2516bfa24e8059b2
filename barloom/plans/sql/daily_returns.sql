SELECT symbol, date, open_price, close_price, daily_return FROM equity_days
