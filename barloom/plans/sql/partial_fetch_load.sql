WITH attempts AS (
    SELECT fetch_id, attempt, count(error_type) AS errors FROM broker_replies GROUP BY fetch_id, attempt
    QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY attempt) <= 5
), bodies AS (
    SELECT DISTINCT fetch_id, reply_id, instrument_token, try_cast(body AS JSON) AS body
    FROM broker_replies
    SEMI JOIN (SELECT fetch_id, min(attempt) AS attempt FROM attempts WHERE errors = 0 GROUP BY ALL)
        USING (fetch_id, attempt)
), readable AS (
    SELECT *, json_extract(body, '$[*]') AS items FROM bodies
    QUALIFY bool_and(coalesce(json_type(body) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(body, '$[*]')), false))
        OVER (PARTITION BY fetch_id)
), sent AS (
    SELECT tradingsymbol AS symbol, instrument_token, exchange,
        try_cast(left(item ->> 'date', 19) AS TIMESTAMP) AS timestamp,
        (item ->> 'open')::DOUBLE AS open, (item ->> 'high')::DOUBLE AS high,
        (item ->> 'low')::DOUBLE AS low, (item ->> 'close')::DOUBLE AS close,
        (item ->> 'volume')::BIGINT AS volume, fetch_id, min([reply_id, position]) AS first_sent
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS position FROM readable)
    JOIN token_instruments USING (instrument_token)
    WHERE regexp_matches(item ->> 'date', '^\d{4}-\d{2}-\d{2}[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], json_type(item, ['open', 'high', 'low', 'close']))
        AND json_type(item, 'volume') IN ('BIGINT', 'UBIGINT')
    GROUP BY ALL
)
SELECT * EXCLUDE (first_sent) FROM sent WHERE volume >= 0 AND COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY first_sent DESC) = 1
