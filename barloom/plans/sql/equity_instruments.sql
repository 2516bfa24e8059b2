SELECT pos, instrument_token, exchange, tradingsymbol, name, id, ticker FROM master WHERE instrument_type = 'EQ'
