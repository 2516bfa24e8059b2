WITH ages AS (
    SELECT symbol, timestamp::DATE AS date, count(*) AS total, count(*) FILTER (started_at < '2024-03-01') AS earlier
    FROM equity_1min LEFT JOIN load_runs USING (load_id) GROUP BY ALL
)
SELECT symbol, date, daily_return, volatility, bar_count,
    CASE earlier WHEN total THEN 'kept' WHEN 0 THEN 'inserted' ELSE 'updated' END AS action
FROM equity_days JOIN ages USING (symbol, date)
