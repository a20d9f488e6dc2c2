-- Failing rows per sheet and check.
WITH assessments_checks AS (
    SELECT 'assessments' AS table_name, count(*) AS rows_checked,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM assessments)) AS repeated_row,
           count(*) FILTER (proposal_id IS NULL) AS null_id,
           count(*) FILTER (challenge IS NULL) AS null_challenge,
           count(*) FILTER (len([r FOR r IN [impact, feasibility, auditability] IF NOT isnan(r)]) < 3)
               AS missing_rating,
           count(*) FILTER (
               len([r FOR r IN [impact, feasibility, auditability] IF NOT isnan(r) AND r NOT BETWEEN 1 AND 5]) > 0
           ) AS off_scale
    FROM assessments
),
proposals_checks AS (
    SELECT 'proposals' AS table_name, count(*) AS rows_checked,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM proposals)) AS repeated_row,
           count(*) FILTER (proposal_id IS NULL) AS null_id,
           count(*) FILTER (challenge IS NULL) AS null_challenge,
           count(*) FILTER (rating IS NULL OR isnan(rating)) AS missing_rating,
           count(*) FILTER (NOT isnan(rating) AND rating NOT BETWEEN 1 AND 5) AS off_scale
    FROM proposals
),
withdrawals_checks AS (
    SELECT 'withdrawals' AS table_name, count(*) AS rows_checked,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM withdrawals)) AS repeated_row,
           count(*) FILTER (proposal_id IS NULL) AS null_id
    FROM withdrawals
),
voting_results_checks AS (
    SELECT 'voting_results' AS table_name, count(*) AS rows_checked,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM voting_results)) AS repeated_row,
           count(*) FILTER (internal_id IS NULL) AS null_id,
           count(*) FILTER (
               (status IN ('FUNDED', 'NOT_FUNDED') AND meets_approval_threshold IN ('YES', 'NO')) IS NOT TRUE
           ) AS unknown_flag
    FROM voting_results
),
checks AS (
    FROM assessments_checks
    UNION ALL BY NAME FROM proposals_checks
    UNION ALL BY NAME FROM withdrawals_checks
    UNION ALL BY NAME FROM voting_results_checks
)
SELECT table_name, check_name, rows_checked, rows_failed
FROM checks
UNPIVOT (rows_failed FOR check_name IN (null_id, repeated_row, null_challenge, missing_rating, off_scale, unknown_flag))
