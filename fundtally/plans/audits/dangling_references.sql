-- The ids that do not occur in the table they point to.
WITH dangling (source_column, missing_id) AS (
    SELECT 'assessments.proposal_id', s.proposal_id
    FROM assessments s ANTI JOIN proposals t ON s.proposal_id = t.proposal_id
    UNION ALL
    SELECT 'withdrawals.proposal_id', s.proposal_id
    FROM withdrawals s ANTI JOIN proposals t ON s.proposal_id = t.proposal_id
    UNION ALL
    SELECT 'voting_results.internal_id', s.internal_id
    FROM voting_results s ANTI JOIN proposals t ON s.internal_id = t.proposal_id
    UNION ALL
    SELECT 'proposal_catalog.category', s.category
    FROM proposal_catalog s ANTI JOIN challenge_map t ON s.category = t.id
    UNION ALL
    SELECT 'challenge_map.id', s.id
    FROM challenge_map s ANTI JOIN campaigns t ON s.id = t.campaign_id
)
SELECT source_column, missing_id, count(*) AS row_count FROM dangling WHERE missing_id IS NOT NULL GROUP BY ALL
