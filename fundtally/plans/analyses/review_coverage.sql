-- Standing proposals per challenge that have fewer than three assessors.
WITH covered AS (
    SELECT p.challenge, p.proposal_id, count(DISTINCT a.assessor_id) FILTER (NOT isnan(a.impact)) AS coverage
    FROM proposals p
    ANTI JOIN withdrawals w ON w.proposal_id = p.proposal_id
    LEFT JOIN assessments a ON a.proposal_id = p.proposal_id
    WHERE p.challenge IS NOT NULL AND p.proposal_id IS NOT NULL
    GROUP BY ALL
)
SELECT challenge, count(*) AS proposal_count, count(*) FILTER (coverage = 0) AS unreviewed,
       count(*) FILTER (coverage < 3) AS under_reviewed, sum(greatest(3 - coverage, 0))::BIGINT AS reviews_needed,
       max(coverage) AS max_coverage
FROM covered
GROUP BY challenge
