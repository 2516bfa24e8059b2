WITH loads AS (
    SELECT symbol, timestamp::DATE AS date,
        arg_min(load_id, ingest_seq) AS first_load_id, arg_max(load_id, ingest_seq) AS last_load_id
    FROM equity_1min GROUP BY ALL
), first_bars AS (
    SELECT l.*, timestamp, arg_max(close, ingest_seq) AS close
    FROM equity_1min r JOIN loads l ON r.symbol = l.symbol AND timestamp::DATE = date AND load_id = first_load_id
    GROUP BY ALL
), first_days AS (
    SELECT symbol, date, first_load_id, last_load_id, arg_min(close, timestamp) AS a, arg_max(close, timestamp) AS z
    FROM first_bars GROUP BY ALL
)
SELECT symbol, date, first_load_id, last_load_id,
    round_even((z - a) / nullif(a, 0) * 100 * 100, 0) / 100 + 0.0 AS first_return, daily_return AS current_return
FROM first_days JOIN equity_days USING (symbol, date)
WHERE first_return IS DISTINCT FROM current_return
