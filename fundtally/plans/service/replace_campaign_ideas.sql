-- The saved ideas after each complete crawl has replaced its campaign's rows.
WITH readable AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM api_responses
    WHERE endpoint = 'ideas' AND status = 200 AND campaign_id IS NOT NULL AND json_type(doc) = 'ARRAY'
),
pages AS (
    SELECT campaign_id, page, doc, json_array_length(doc)::BIGINT AS size FROM readable
    WHERE page IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY campaign_id, page ORDER BY fetched_at DESC, response_id DESC) = 1
),
full_run AS (
    SELECT campaign_id, page FROM pages
    WHERE size = 50 AND page >= 0
    QUALIFY page = row_number() OVER (PARTITION BY campaign_id ORDER BY page) - 1
),
ends AS (
    SELECT campaign_id, count(f.page)::INT AS last_page
    FROM (SELECT DISTINCT campaign_id FROM pages) LEFT JOIN full_run f USING (campaign_id)
    GROUP BY ALL
),
complete AS (
    SELECT ends.* FROM ends JOIN pages USING (campaign_id) WHERE page = last_page
),
elements AS (
    SELECT *, unnest(doc::JSON[]) AS idea, (generate_subscripts(doc::JSON[], 1) - 1)::INT AS slot FROM pages
)
SELECT campaign_id, page, slot, idea_id, stage_label, author_id, false AS replaced
FROM ideas ANTI JOIN complete USING (campaign_id)
UNION ALL
SELECT campaign_id, page, slot, (idea ->> 'id')::BIGINT, idea ->> 'stageLabel', (idea ->> 'authorId')::BIGINT, true
FROM elements JOIN complete USING (campaign_id)
WHERE page BETWEEN 0 AND last_page
