WITH bars AS (
    SELECT *, (SELECT max(dump_date) FROM instrument_archive WHERE dump_date <= date) AS dump_date FROM equity_bars
), tokens AS (
    SELECT * FROM instrument_archive
    QUALIFY row_number() OVER (PARTITION BY dump_date, instrument_token ORDER BY pos) = 1
)
SELECT symbol, instrument_token,
    CASE WHEN dump_date IS NULL THEN 'no_dump' WHEN pos IS NULL THEN 'unknown_token'
        WHEN tradingsymbol = symbol THEN 'exact' WHEN starts_with(tradingsymbol, symbol || '-') THEN 'suffix'
        ELSE 'other' END AS status,
    count(*) AS bar_count, min(date) AS first_date, max(date) AS last_date
FROM bars LEFT JOIN tokens USING (dump_date, instrument_token) GROUP BY ALL
