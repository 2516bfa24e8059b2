WITH dumps AS (
    SELECT dump_date, lead(dump_date) OVER (ORDER BY dump_date) AS next_dump
    FROM (SELECT DISTINCT dump_date FROM instrument_archive)
), listings AS (
    SELECT * FROM instrument_archive JOIN dumps USING (dump_date)
    WHERE exchange IS NOT NULL AND tradingsymbol IS NOT NULL
        AND pos IN (SELECT min(pos) FROM instrument_archive GROUP BY dump_date, exchange, tradingsymbol)
), starts AS (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM listings p
        WHERE p.next_dump = l.dump_date AND p.exchange = l.exchange AND p.tradingsymbol = l.tradingsymbol
            AND p.instrument_token = l.instrument_token AND p.name IS NOT DISTINCT FROM l.name
            AND p.lot_size IS NOT DISTINCT FROM l.lot_size
    ) AS is_start
    FROM listings l
), runs AS (
    SELECT *, sum(is_start::INT) OVER (PARTITION BY exchange, tradingsymbol ORDER BY dump_date) AS run FROM starts
)
SELECT exchange, tradingsymbol, min(dump_date) AS valid_from, arg_max_null(next_dump, dump_date) AS valid_to,
    instrument_token, name, lot_size
FROM runs GROUP BY exchange, tradingsymbol, run, instrument_token, name, lot_size
