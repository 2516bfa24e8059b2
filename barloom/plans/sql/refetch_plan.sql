WITH calendar AS (
    SELECT date, row_number() OVER (ORDER BY date) AS day_no FROM (SELECT DISTINCT date FROM equity_days)
), missing AS (
    SELECT symbol, unnest((SELECT list(date) FROM calendar)) AS date FROM broad
    EXCEPT
    SELECT symbol, date FROM equity_days
)
SELECT symbol, min(date) AS from_date, max(date) AS to_date, count(*) AS missing_days
FROM (
    SELECT *, day_no - row_number() OVER (PARTITION BY symbol ORDER BY date) AS run
    FROM missing JOIN calendar USING (date)
)
GROUP BY symbol, run
