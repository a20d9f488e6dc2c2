-- Distinct, new, returning and retained people per fund.
WITH fund_ideas AS (
    SELECT i.*, c.group_id FROM ideas i JOIN campaigns c USING (campaign_id)
    WHERE c.group_id IS NOT NULL
),
funds AS (
    SELECT group_id, min(created_at) AS opened_at, row_number() OVER (ORDER BY opened_at NULLS LAST, group_id) AS turn
    FROM fund_ideas GROUP BY group_id
),
members AS (
    SELECT *, unnest(list_distinct([author_id] || [c.id FOR c IN coalesce(contributors, [])])) AS person_id
    FROM fund_ideas
),
careers AS (
    SELECT group_id, person_id, author_id,
           turn > min(turn) OVER (PARTITION BY person_id) AS seen_before,
           turn < max(turn) OVER (PARTITION BY person_id) AS seen_later
    FROM members JOIN funds USING (group_id)
)
SELECT group_id, opened_at, count(DISTINCT author_id) AS proposers, count(DISTINCT person_id) AS participants,
       count(DISTINCT person_id) FILTER (NOT seen_before) AS newcomers,
       count(DISTINCT person_id) FILTER (seen_before) AS returners,
       count(DISTINCT person_id) FILTER (seen_later) AS retained
FROM funds LEFT JOIN careers USING (group_id)
GROUP BY ALL
