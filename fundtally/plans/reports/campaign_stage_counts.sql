-- Each campaign's stage list as columns, with the stages it lacks or repeats.
WITH stage_counts AS (
    SELECT *,
           coalesce(list_filter(stage_statistics, lambda s: s.label = 'Archive')[-1].idea_count, 0) AS archived,
           coalesce(list_filter(stage_statistics, lambda s: s.label = 'Assess QA')[-1].idea_count, 0) AS assess_qa,
           coalesce(list_filter(stage_statistics, lambda s: s.label = 'Governance phase')[-1].idea_count, 0)
               AS governance,
           coalesce(list_filter(stage_statistics, lambda s: s.label = 'Insight sharing reserve')[-1].idea_count, 0)
               AS insights
    FROM campaigns
),
labelled AS (
    SELECT *, [s.label FOR s IN coalesce(stage_statistics, [])] AS listed,
           ['Archive', 'Assess QA', 'Governance phase', 'Insight sharing reserve'] AS labels
    FROM stage_counts
)
SELECT campaign_id, archived, assess_qa, governance, insights,
       [l FOR l IN labels IF len([x FOR x IN listed IF x = l]) = 0] AS missing_labels,
       [l FOR l IN labels IF len([x FOR x IN listed IF x = l]) > 1] AS repeated_labels
FROM labelled
