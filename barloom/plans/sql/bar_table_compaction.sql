SELECT table_name, strftime(timestamp, '%Y%m')::INT AS yyyymm,
    count(*) AS rows_before, count(kept_volume) AS rows_after, sum(kept_volume)::BIGINT AS volume_after
FROM (
    SELECT 'equity_1min' AS table_name, r.timestamp, b.volume AS kept_volume
    FROM equity_1min r LEFT JOIN equity_bars b USING (ingest_seq)
    UNION ALL
    SELECT 'futures_1min', r.timestamp, b.volume FROM futures_1min r LEFT JOIN futures_bars b USING (ingest_seq)
    UNION ALL
    SELECT 'options_1min', r.timestamp, b.volume FROM options_1min r LEFT JOIN option_bars b USING (ingest_seq)
)
GROUP BY ALL
