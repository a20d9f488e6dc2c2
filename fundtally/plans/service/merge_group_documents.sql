-- The saved group documents after the newer fetched ones are merged in.
WITH latest AS (
    SELECT group_id, fetched_at, try_cast(body AS JSON) AS doc FROM api_responses
    WHERE endpoint = 'group' AND status = 200 AND group_id IS NOT NULL AND json_array_length(doc) > 0
    QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY fetched_at DESC, response_id DESC) = 1
),
winners AS (
    SELECT n.group_id,
           from_json(
               replace(doc, '"stageStatistics":', '"stage_statistics":').replace('"ideaCount":', '"idea_count":'),
               '[{"campaigns": [{"id": "BIGINT", "stage_statistics": [{"label": "TEXT", "idea_count": "BIGINT"}]}]}]'
           ) AS response,
           n.fetched_at, if(o.group_id IS NULL, 'inserted', 'updated') AS action
    FROM latest n LEFT JOIN campaign_groups o ON o.group_id = n.group_id
    WHERE o.group_id IS NULL OR n.fetched_at > o.fetched_at
)
SELECT * FROM winners
UNION ALL
SELECT group_id, response, fetched_at, 'kept' FROM campaign_groups ANTI JOIN winners USING (group_id)
