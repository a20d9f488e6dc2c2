-- Stage and comment counts from each campaign's latest good document.
WITH readable AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM api_responses
    WHERE endpoint = 'campaign' AND status = 200 AND campaign_id IS NOT NULL AND json_type(doc) = 'OBJECT'
),
documents AS (
    SELECT campaign_id, fetched_at, response_id, (doc ->> 'commentCount')::BIGINT AS comment_count,
           [{'label': s ->> 'label', 'idea_count': (s ->> 'ideaCount')::BIGINT}
            FOR s IN (doc -> 'stageStatistics')::JSON[]] AS stage_statistics
    FROM readable
),
latest AS (
    SELECT * FROM documents
    QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY fetched_at DESC, response_id DESC) = 1
),
stage_counts AS (
    SELECT *,
           coalesce(list_filter(stage_statistics, lambda s: s.label = 'Insight sharing reserve')[-1].idea_count, 0)
               AS insights,
           coalesce(list_filter(stage_statistics, lambda s: s.label = 'Archive')[-1].idea_count, 0) AS archived,
           coalesce(list_filter(stage_statistics, lambda s: s.label = 'Governance phase')[-1].idea_count, 0)
               AS active
    FROM latest
)
SELECT campaign_id, fetched_at, insights, active + archived AS ideas, active AS proposals, comment_count AS comments
FROM stage_counts
