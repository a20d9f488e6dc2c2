-- Money requested per campaign, in all and by its funded proposals.
WITH first_listings AS (
    SELECT *, idea_id IN (SELECT internal_id FROM voting_results WHERE status = 'FUNDED') AS funded
    FROM ideas
    WHERE idea_id IS NOT NULL AND stage_label IN ('Assess QA', 'Governance phase')
    QUALIFY row_number() OVER (PARTITION BY campaign_id, idea_id ORDER BY page, slot) = 1
),
asks AS (
    SELECT *,
           CASE
               WHEN regexp_full_match(amount ->> '$', ' *[+-]?\d+ *') THEN try_cast(amount ->> '$' AS BIGINT)
               WHEN json_type(amount) = 'DOUBLE' THEN try_cast(trunc(try_cast(amount AS DOUBLE)) AS BIGINT)
           END AS ask
    FROM (SELECT *, try_cast(custom_fields AS JSON) -> '$.requested_funds' AS amount FROM first_listings)
)
SELECT campaign_id, count(*) AS proposal_count, count(*) FILTER (funded) AS funded_count,
       coalesce(sum(ask), 0)::BIGINT AS total_ask, coalesce(sum(ask) FILTER (funded), 0)::BIGINT AS funded_ask,
       funded_ask / nullif(total_ask, 0) AS funded_share
FROM asks
GROUP BY campaign_id
