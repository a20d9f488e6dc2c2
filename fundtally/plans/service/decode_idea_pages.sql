-- One row per idea on the latest readable copy of each logged page.
WITH readable AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM api_responses
    WHERE endpoint = 'ideas' AND status = 200 AND campaign_id IS NOT NULL AND json_type(doc) = 'ARRAY'
),
pages AS (
    SELECT campaign_id, page, doc, json_array_length(doc)::BIGINT AS size FROM readable
    WHERE page IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY campaign_id, page ORDER BY fetched_at DESC, response_id DESC) = 1
),
elements AS (
    SELECT *, unnest(doc::JSON[]) AS idea, (generate_subscripts(doc::JSON[], 1) - 1)::INT AS slot FROM pages
),
with_fields AS (
    SELECT *, idea -> 'customFieldsByKey' AS custom_fields FROM elements
),
asks AS (
    SELECT *,
           CASE
               WHEN regexp_full_match(amount ->> '$', ' *[+-]?\d+ *') THEN try_cast(amount ->> '$' AS BIGINT)
               WHEN json_type(amount) = 'DOUBLE' THEN try_cast(trunc(try_cast(amount AS DOUBLE)) AS BIGINT)
           END AS ask
    FROM (SELECT *, try_cast(custom_fields AS JSON) -> '$.requested_funds' AS amount FROM with_fields)
)
SELECT campaign_id, page, slot, (idea ->> 'id')::BIGINT AS idea_id, idea ->> 'title' AS title,
       idea ->> 'stageLabel' AS stage_label, (idea ->> 'authorId')::BIGINT AS author_id,
       [(c ->> 'id')::BIGINT FOR c IN (idea -> 'contributors')::JSON[]] AS contributor_ids, ask
FROM asks
