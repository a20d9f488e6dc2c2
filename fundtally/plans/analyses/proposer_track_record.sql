-- Each idea with its author's earlier ideas and what they won.
WITH first_listings AS (
    SELECT *, idea_id IN (SELECT internal_id FROM voting_results WHERE status = 'FUNDED') AS funded
    FROM ideas
    WHERE idea_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY idea_id ORDER BY campaign_id, page, slot) = 1
),
asks AS (
    SELECT *,
           CASE
               WHEN regexp_full_match(amount ->> '$', ' *[+-]?\d+ *') THEN try_cast(amount ->> '$' AS BIGINT)
               WHEN json_type(amount) = 'DOUBLE' THEN try_cast(trunc(try_cast(amount AS DOUBLE)) AS BIGINT)
           END AS ask
    FROM (SELECT *, try_cast(custom_fields AS JSON) -> '$.requested_funds' AS amount FROM first_listings)
)
SELECT i.idea_id, i.author_id, count(e.idea_id) AS earlier_ideas, count(*) FILTER (e.funded) AS earlier_funded,
       coalesce(sum(e.ask) FILTER (e.funded), 0)::BIGINT AS earlier_funded_ask
FROM asks i LEFT JOIN asks e ON e.author_id = i.author_id AND e.created_at < i.created_at
WHERE i.author_id IS NOT NULL AND i.created_at IS NOT NULL
GROUP BY ALL
