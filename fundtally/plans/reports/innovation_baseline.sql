-- Stage counts, distinct people and requested funds per mapped challenge.
WITH titles AS (
    SELECT title AS challenge, id AS campaign_id FROM challenge_map
    WHERE title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY pos DESC) = 1
),
stage_counts AS (
    SELECT *,
           coalesce(list_filter(stage_statistics, lambda s: s.label = 'Insight sharing reserve')[-1].idea_count, 0)
               AS insights,
           coalesce(list_filter(stage_statistics, lambda s: s.label = 'Archive')[-1].idea_count, 0) AS archived,
           coalesce(list_filter(stage_statistics, lambda s: s.label = 'Assess QA')[-1].idea_count, 0) AS active
    FROM campaigns
),
pages AS (
    SELECT campaign_id, page, count(*) AS size FROM ideas GROUP BY ALL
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
kept AS (
    SELECT * FROM ideas JOIN ends USING (campaign_id)
    WHERE page BETWEEN 0 AND last_page AND stage_label = 'Assess QA'
),
members AS (
    SELECT *, unnest(list_distinct([author_id] || [c.id FOR c IN coalesce(contributors, [])])) AS person_id
    FROM kept
),
appearances AS (
    SELECT campaign_id, person_id,
           coalesce(person_id = author_id, false) AS authors,
           coalesce(list_contains([c.id FOR c IN contributors], person_id), false) AS contributes,
           bool_or(authors) OVER (PARTITION BY campaign_id, person_id ORDER BY page, slot) AS has_authored
    FROM members
),
head_counts AS (
    SELECT campaign_id,
           count(DISTINCT person_id) FILTER (authors) AS proposers,
           count(DISTINCT person_id) FILTER (contributes AND NOT has_authored) AS coproposers,
           count(DISTINCT person_id) AS participants
    FROM appearances
    GROUP BY ALL
),
asks AS (
    SELECT *,
           CASE
               WHEN regexp_full_match(amount ->> '$', ' *[+-]?\d+ *') THEN try_cast(amount ->> '$' AS BIGINT)
               WHEN json_type(amount) = 'DOUBLE' THEN try_cast(trunc(try_cast(amount AS DOUBLE)) AS BIGINT)
           END AS ask
    FROM (SELECT *, try_cast(custom_fields AS JSON) -> '$.requested_funds' AS amount FROM kept)
),
amounts AS (
    SELECT campaign_id, sum(ask)::BIGINT AS total_ask, count(*) - count(ask) AS invalid_asks FROM asks GROUP BY ALL
)
SELECT challenge, insights, archived + active AS ideas, archived, active AS proposals,
       coalesce(proposers, 0) AS proposers, coalesce(coproposers, 0) AS coproposers,
       coalesce(participants, 0) AS participants,
       coalesce(total_ask, 0) AS total_ask, coalesce(invalid_asks, 0) AS invalid_asks
FROM titles
LEFT JOIN stage_counts USING (campaign_id)
LEFT JOIN head_counts USING (campaign_id)
LEFT JOIN amounts USING (campaign_id)
