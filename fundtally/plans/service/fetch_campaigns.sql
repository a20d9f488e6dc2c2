-- How the request for each mapped campaign's document ends when the log is replayed.
WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY response_id) AS attempt
    FROM api_responses WHERE endpoint = 'campaign'
),
answers AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM attempts
    WHERE attempt <= 16 AND status IS NOT NULL
    QUALIFY attempt = min(attempt) OVER (PARTITION BY campaign_id)
)
SELECT m.id AS campaign_id,
       CASE
           WHEN status IS NULL THEN 'unreachable' WHEN status <> 200 THEN 'refused'
           WHEN json_type(doc) = 'OBJECT' THEN 'ok' ELSE 'malformed'
       END AS outcome,
       coalesce(attempt, 16)::INT AS attempts, response_id, status, if(outcome = 'ok', body, NULL) AS body
FROM (SELECT DISTINCT id FROM challenge_map WHERE id IS NOT NULL) m
LEFT JOIN answers a ON a.campaign_id = m.id
