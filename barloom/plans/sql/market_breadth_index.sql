SELECT *, sum(advancers - decliners) OVER w::BIGINT AS advance_decline_line,
    100 * product(1 + mean_return / 100) OVER w AS index_level
FROM (
    SELECT list_name, date, count(*) FILTER (daily_return > 0) AS advancers,
        count(*) FILTER (daily_return < 0) AS decliners, count(*) FILTER (daily_return = 0) AS unchanged,
        sum(hundredths) / (100 * count(*)) AS mean_return
    FROM equity_days JOIN members USING (symbol) WHERE daily_return IS NOT NULL GROUP BY ALL
)
WINDOW w AS (PARTITION BY list_name ORDER BY date)
