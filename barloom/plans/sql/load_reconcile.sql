WITH batches AS (
    SELECT load_id, symbol, start_date, end_date, max(ingest_seq) AS last_seq,
        count(DISTINCT (timestamp, open, high, low, close, volume)) AS batch_count
    FROM equity_1min JOIN load_runs USING (load_id) GROUP BY ALL
)
SELECT b.load_id, b.symbol, batch_count, count(DISTINCT timestamp) AS stored_count,
    batch_count <> stored_count AS mismatch
FROM batches b LEFT JOIN equity_1min r
    ON r.symbol = b.symbol AND r.ingest_seq <= last_seq AND timestamp::DATE BETWEEN start_date AND end_date
GROUP BY b.load_id, b.symbol, batch_count
