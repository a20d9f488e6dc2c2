-- The saved campaign documents after the newer fetched ones are merged in.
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
winners AS (
    SELECT n.*, o.group_id, if(o.campaign_id IS NULL, 'inserted', 'updated') AS action
    FROM latest n LEFT JOIN campaigns o ON o.campaign_id = n.campaign_id
    WHERE o.campaign_id IS NULL OR n.fetched_at > o.fetched_at
)
SELECT campaign_id, group_id, comment_count, stage_statistics, fetched_at, action FROM winners
UNION ALL
SELECT campaign_id, group_id, comment_count, stage_statistics, fetched_at, 'kept'
FROM campaigns ANTI JOIN winners USING (campaign_id)
