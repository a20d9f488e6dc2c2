-- The fund totals that differ from the sum over the fund's campaigns.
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
),
stage_counts AS (
    SELECT *,
           coalesce(list_filter(stage_statistics, lambda s: s.label = 'Archive')[-1].idea_count, 0) AS archived,
           coalesce(list_filter(stage_statistics, lambda s: s.label = 'Insight sharing reserve')[-1].idea_count, 0)
               AS insights,
           coalesce(list_filter(stage_statistics, lambda s: s.label = 'Assess QA')[-1].idea_count, 0) AS active
    FROM campaigns
),
by_fund AS (
    FROM totals UNPIVOT (fund_total FOR figure IN (archived, insights, active))
),
by_campaign AS (
    FROM stage_counts UNPIVOT (ideas FOR figure IN (archived, insights, active))
)
SELECT group_id, figure, fund_total, coalesce(sum(ideas), 0)::BIGINT AS campaign_total,
       fund_total - campaign_total AS gap
FROM by_fund LEFT JOIN by_campaign USING (group_id, figure)
GROUP BY group_id, figure, fund_total
HAVING gap <> 0
