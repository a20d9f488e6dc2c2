-- Stage totals per fund, from the document that replaying the log gives.
WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY response_id) AS attempt
    FROM api_responses WHERE endpoint = 'group'
),
answers AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM attempts
    WHERE attempt <= 16 AND status IS NOT NULL
    QUALIFY attempt = min(attempt) OVER (PARTITION BY group_id)
),
outcomes AS (
    SELECT group_id, doc,
           CASE
               WHEN status IS NULL THEN 'unreachable' WHEN status <> 200 THEN 'refused'
               WHEN json_array_length(doc) > 0 THEN 'ok' ELSE 'malformed'
           END AS outcome
    FROM (SELECT DISTINCT group_id FROM attempts WHERE group_id IS NOT NULL) LEFT JOIN answers USING (group_id)
),
funds AS (
    SELECT * FROM outcomes WHERE outcome = 'ok'
),
entries AS (
    SELECT group_id, entry ->> 'label' AS label, (entry ->> 'ideaCount')::BIGINT AS idea_count
    FROM (SELECT group_id, unnest(json_extract(doc, '$[0].campaigns[*].stageStatistics[*]')) AS entry FROM funds)
),
totals AS (
    SELECT group_id,
           coalesce(sum(idea_count) FILTER (label = 'Archive'), 0)::BIGINT AS archived,
           coalesce(sum(idea_count) FILTER (label = 'Insight sharing reserve'), 0)::BIGINT AS insights,
           coalesce(sum(idea_count) FILTER (label = 'Assess QA'), 0)::BIGINT AS active
    FROM funds LEFT JOIN entries USING (group_id)
    GROUP BY ALL
)
SELECT group_id, outcome, active + archived AS submissions, archived, insights, active
FROM outcomes LEFT JOIN totals USING (group_id)
