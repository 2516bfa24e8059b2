WITH attempts AS (
    SELECT fetch_id, attempt, count(error_type) AS errors FROM broker_replies GROUP BY fetch_id, attempt
    QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY attempt) <= 5
), bodies AS (
    SELECT DISTINCT fetch_id, reply_id, try_cast(body AS JSON) AS body
    FROM broker_replies
    SEMI JOIN (SELECT fetch_id, min(attempt) AS attempt FROM attempts WHERE errors = 0 GROUP BY ALL)
        USING (fetch_id, attempt)
), items AS (
    SELECT fetch_id, reply_id, unnest(json_extract(body, '$[*]')) AS item FROM bodies WHERE json_type(body) = 'ARRAY'
), readable AS (
    SELECT * FROM items
    QUALIFY bool_and(
        json_type(item) = 'OBJECT' AND coalesce(json_type(item, 'date'), 'NULL') IN ('NULL', 'VARCHAR')
        AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'], json_type(item, ['open', 'high', 'low', 'close']))
        AND list_has_all(['NULL', 'BIGINT', 'UBIGINT'], json_type(item, ['volume', 'oi']))
    ) OVER (PARTITION BY reply_id)
)
SELECT fetch_id, item ->> 'date' AS date,
    (item ->> 'open')::DOUBLE AS open, (item ->> 'high')::DOUBLE AS high,
    (item ->> 'low')::DOUBLE AS low, (item ->> 'close')::DOUBLE AS close,
    (item ->> 'volume')::BIGINT AS volume, (item ->> 'oi')::BIGINT AS oi,
    min(reply_id) AS first_reply_id, count(*) AS copies
FROM readable GROUP BY ALL
