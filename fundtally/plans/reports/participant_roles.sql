-- The people behind each campaign's active ideas, and their roles.
WITH pages AS (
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
)
SELECT campaign_id, person_id, count(*) FILTER (authors) AS authored, count(*) FILTER (contributes) AS contributed,
       bool_or(authors) AS is_proposer, bool_or(contributes AND NOT has_authored) AS is_coproposer
FROM appearances
GROUP BY ALL
