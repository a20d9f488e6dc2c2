-- The five authors of each fund who ask for the most.
WITH fund_ideas AS (
    SELECT i.*, c.group_id FROM ideas i JOIN campaigns c USING (campaign_id)
    WHERE c.group_id IS NOT NULL AND stage_label = 'Assess QA'
),
asks AS (
    SELECT *,
           CASE
               WHEN regexp_full_match(amount ->> '$', ' *[+-]?\d+ *') THEN try_cast(amount ->> '$' AS BIGINT)
               WHEN json_type(amount) = 'DOUBLE' THEN try_cast(trunc(try_cast(amount AS DOUBLE)) AS BIGINT)
           END AS ask
    FROM (SELECT *, try_cast(custom_fields AS JSON) -> '$.requested_funds' AS amount FROM fund_ideas)
),
authors AS (
    SELECT group_id, author_id, count(*) AS proposal_count, sum(ask)::BIGINT AS total_ask
    FROM asks WHERE author_id IS NOT NULL AND ask > 0 GROUP BY ALL
)
SELECT group_id, row_number() OVER (PARTITION BY group_id ORDER BY total_ask DESC, author_id)::INT AS rank_no,
       author_id, proposal_count, total_ask, total_ask / sum(total_ask) OVER (PARTITION BY group_id) AS ask_share
FROM authors
QUALIFY rank_no <= 5
