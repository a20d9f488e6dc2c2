-- Stage totals per fund, from the first element of its document.
WITH funds AS (
    SELECT group_id, response[1].campaigns AS listed FROM campaign_groups WHERE len(response) > 0
),
entries AS (
    SELECT group_id, unnest(campaign.stage_statistics, recursive := true)
    FROM (SELECT group_id, unnest(listed) AS campaign FROM funds)
),
totals AS (
    SELECT group_id,
           coalesce(sum(idea_count) FILTER (label = 'Archive'), 0)::BIGINT AS archived,
           coalesce(sum(idea_count) FILTER (label = 'Insight sharing reserve'), 0)::BIGINT AS insights,
           coalesce(sum(idea_count) FILTER (label = 'Assess QA'), 0)::BIGINT AS active
    FROM funds LEFT JOIN entries USING (group_id)
    GROUP BY ALL
)
SELECT group_id, active + archived AS submissions, archived, insights, active
FROM campaign_groups LEFT JOIN totals USING (group_id)
