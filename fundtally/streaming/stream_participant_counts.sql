-- Active ideas and distinct people per campaign, once all pages have arrived.
WITH kept AS (
    SELECT * FROM ideas WHERE stage_label = 'Assess QA'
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
)
SELECT campaign_id, active, coalesce(proposers, 0) AS proposers, coalesce(coproposers, 0) AS coproposers,
       coalesce(participants, 0) AS participants
FROM (SELECT campaign_id, count(*) AS active FROM kept GROUP BY ALL) LEFT JOIN head_counts USING (campaign_id)
