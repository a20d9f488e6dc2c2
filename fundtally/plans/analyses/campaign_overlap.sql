-- The people that two campaigns of a fund share.
WITH fund_ideas AS (
    SELECT i.*, c.group_id FROM ideas i JOIN campaigns c USING (campaign_id)
    WHERE c.group_id IS NOT NULL AND stage_label = 'Assess QA'
),
members AS (
    SELECT *, unnest(list_distinct([author_id] || [c.id FOR c IN coalesce(contributors, [])])) AS person_id
    FROM fund_ideas
),
people AS (
    SELECT *, count(*) OVER (PARTITION BY campaign_id) AS size
    FROM (SELECT DISTINCT group_id, campaign_id, person_id FROM members)
)
SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, group_id, count(*) AS shared_people,
       count(*) / (a.size + b.size - count(*)) AS overlap_share
FROM people a JOIN people b USING (group_id, person_id)
WHERE a.campaign_id < b.campaign_id
GROUP BY a.campaign_id, b.campaign_id, group_id, a.size, b.size
