SELECT r.symbol, r.exchange,
    CASE WHEN i.pos IS NULL THEN 'none' WHEN i.tradingsymbol = r.symbol THEN 'exact' ELSE 'fallback' END AS match_kind,
    i.tradingsymbol AS matched_symbol, nullif(i.instrument_token, 0) AS instrument_token
FROM (SELECT DISTINCT symbol, exchange FROM fetch_requests WHERE symbol IS NOT NULL AND exchange IS NOT NULL) r
LEFT JOIN instruments i ON i.instrument_type = 'EQ' AND i.exchange = r.exchange
    AND (i.tradingsymbol = r.symbol OR contains(i.tradingsymbol, r.symbol || '-'))
QUALIFY row_number() OVER (PARTITION BY r.symbol, r.exchange ORDER BY match_kind, i.pos) = 1
