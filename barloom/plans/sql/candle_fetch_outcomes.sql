WITH attempts AS (
    SELECT fetch_id, attempt, error_type,
        coalesce(error_type = 'NetworkException' AND contains(error_message, 'Too many requests'), false) AS throttled,
        dense_rank() OVER (PARTITION BY fetch_id ORDER BY attempt) AS place
    FROM broker_replies
    QUALIFY row_number() OVER (PARTITION BY fetch_id, attempt ORDER BY error_type IS NULL, reply_id) = 1
), gone_through AS (
    SELECT * FROM attempts a
    WHERE place <= 5
        AND NOT EXISTS (FROM attempts b WHERE b.fetch_id = a.fetch_id AND b.place < a.place AND NOT b.throttled)
)
SELECT fetch_id,
    CASE WHEN count(error_type) < count(*) THEN 'ok' WHEN NOT bool_and(throttled) THEN 'failed'
        WHEN count(*) = 5 THEN 'exhausted' ELSE 'unfinished' END AS outcome,
    count(*)::INT AS attempts,
    sum(CASE WHEN throttled THEN [10, 20, 40, 80, 160][place] ELSE 0 END)::INT AS wait_seconds,
    arg_max_null(error_type, place) AS error_type
FROM gone_through GROUP BY fetch_id
