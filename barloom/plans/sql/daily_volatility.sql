SELECT symbol, date, volatility FROM equity_days
