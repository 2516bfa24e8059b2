SELECT symbol, date, open_price, close_price, daily_return, volatility, bar_count FROM equity_days
