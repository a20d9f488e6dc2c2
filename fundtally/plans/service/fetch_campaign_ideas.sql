-- How each campaign's crawl ends when the log is replayed page by page.
WITH RECURSIVE attempts AS (
    SELECT *, row_number() OVER (PARTITION BY campaign_id, page ORDER BY response_id) AS attempt
    FROM api_responses WHERE endpoint = 'ideas'
),
answers AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM attempts
    WHERE attempt <= 16 AND status IS NOT NULL
    QUALIFY attempt = min(attempt) OVER (PARTITION BY campaign_id, page)
),
pages AS (
    SELECT campaign_id, page, status,
           if(status = 200 AND json_type(doc) = 'ARRAY', json_array_length(doc), NULL)::BIGINT AS size
    FROM answers
),
asked AS (
    SELECT DISTINCT campaign_id, 0 AS page FROM attempts WHERE campaign_id IS NOT NULL
    UNION ALL
    SELECT campaign_id, page + 1 FROM asked JOIN pages USING (campaign_id, page) WHERE size = 50
)
SELECT campaign_id,
       CASE
           WHEN status IS NULL THEN 'unreachable' WHEN status <> 200 THEN 'refused'
           WHEN size IS NULL THEN 'malformed' ELSE 'complete'
       END AS outcome,
       page AS last_page, 50 * page + coalesce(size, 0) AS idea_count
FROM asked LEFT JOIN pages USING (campaign_id, page)
WHERE size IS DISTINCT FROM 50
