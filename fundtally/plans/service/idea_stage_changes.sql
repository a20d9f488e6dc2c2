-- The number of ideas for each pair of saved and newly sighted stage.
WITH readable AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM api_responses
    WHERE endpoint = 'ideas' AND status = 200 AND campaign_id IS NOT NULL AND json_type(doc) = 'ARRAY'
),
elements AS (
    SELECT *, unnest(doc::JSON[]) AS idea, (generate_subscripts(doc::JSON[], 1) - 1)::INT AS slot FROM readable
),
sighted AS (
    SELECT campaign_id, (idea ->> 'id')::BIGINT AS idea_id, idea ->> 'stageLabel' AS new_stage FROM elements
    QUALIFY row_number() OVER (
        PARTITION BY campaign_id, idea_id ORDER BY fetched_at DESC, response_id DESC, slot DESC
    ) = 1
),
saved AS (
    SELECT campaign_id, idea_id, stage_label AS old_stage FROM ideas
    QUALIFY row_number() OVER (PARTITION BY campaign_id, idea_id ORDER BY page DESC, slot DESC) = 1
)
SELECT old_stage, new_stage, count(*) AS idea_count
FROM saved JOIN sighted USING (campaign_id, idea_id)
GROUP BY ALL
