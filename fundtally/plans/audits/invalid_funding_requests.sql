-- The active ideas whose requested amount is missing or unreadable.
WITH asks AS (
    SELECT *,
           CASE
               WHEN regexp_full_match(amount ->> '$', ' *[+-]?\d+ *') THEN try_cast(amount ->> '$' AS BIGINT)
               WHEN json_type(amount) = 'DOUBLE' THEN try_cast(trunc(try_cast(amount AS DOUBLE)) AS BIGINT)
           END AS ask
    FROM (SELECT *, try_cast(custom_fields AS JSON) -> '$.requested_funds' AS amount FROM ideas)
)
SELECT campaign_id, page, slot, idea_id,
       if(coalesce(json_type(amount), 'NULL') = 'NULL', 'missing', 'unreadable') AS reason
FROM asks
WHERE stage_label = 'Assess QA' AND ask IS NULL
