SELECT symbol, date, open_price, close_price, daily_return, volatility FROM equity_days SEMI JOIN broad USING (symbol)
