WITH batch AS (
    SELECT symbol, timestamp FROM first_listed_candles WHERE timestamp::DATE BETWEEN '2026-02-16' AND '2026-03-31'
), afterwards AS (
    SELECT symbol, timestamp FROM equity_bars WHERE date BETWEEN '2026-02-16' AND '2026-03-31'
    UNION
    SELECT * FROM batch
)
SELECT symbol, instrument_token,
    coalesce(b.n, 0) AS batch_count, coalesce(a.n, 0) AS stored_count, batch_count <> stored_count AS mismatch
FROM broad_tokens
LEFT JOIN (SELECT symbol, count(*) AS n FROM batch GROUP BY symbol) b USING (symbol)
LEFT JOIN (SELECT symbol, count(*) AS n FROM afterwards GROUP BY symbol) a USING (symbol)
