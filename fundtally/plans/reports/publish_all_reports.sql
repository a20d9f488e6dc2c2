-- The number of rows in each of the eight reports.
WITH reviewed AS (
    SELECT count(DISTINCT challenge) AS challenges
    FROM assessments a ANTI JOIN withdrawals w ON a.proposal_id IS NOT DISTINCT FROM w.proposal_id
),
standing_proposals AS (
    SELECT proposal_id, challenge, if(isnan(rating), NULL, rating) AS rating
    FROM proposals p ANTI JOIN withdrawals w ON p.proposal_id IS NOT DISTINCT FROM w.proposal_id
    WHERE challenge IS NOT NULL
),
sizes AS (
    SELECT count(*) AS n FROM standing_proposals GROUP BY challenge
),
pairs AS (
    SELECT p.challenge, if(isnan(p.rating), NULL, p.rating) AS rating, v.status, v.meets_approval_threshold
    FROM proposals p JOIN voting_results v ON p.proposal_id = v.internal_id
)
SELECT 'criteria_score' AS report, challenges AS row_count FROM reviewed
UNION ALL SELECT 'health_check', challenges FROM reviewed
UNION ALL SELECT 'proposals_score', count(*) FROM sizes
    WHERE n >= (SELECT CASE WHEN max(n) >= 6 THEN 6 WHEN max(n) >= 3 THEN 3 ELSE 1 END FROM sizes)
UNION ALL SELECT 'challenge_specific_funded', count(DISTINCT challenge) FROM pairs WHERE status = 'FUNDED'
UNION ALL SELECT 'fund_stats_funded', 1
UNION ALL SELECT 'innovation_baseline', count(DISTINCT title) FROM challenge_map
UNION ALL SELECT 'assign_challenges', count(*) FROM entities
UNION ALL SELECT 'fund_stats', count(*) FROM campaign_groups
