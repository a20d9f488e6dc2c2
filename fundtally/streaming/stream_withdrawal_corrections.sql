-- Standing and withdrawn reviews per challenge, once everything has arrived.
WITH reviews AS (
    SELECT *, list_avg([impact, feasibility, auditability]) AS score
    FROM (
        SELECT * REPLACE (
            if(isnan(impact), NULL, impact) AS impact,
            if(isnan(feasibility), NULL, feasibility) AS feasibility,
            if(isnan(auditability), NULL, auditability) AS auditability
        )
        FROM assessments
    )
),
flagged AS (
    SELECT *, EXISTS (FROM withdrawals w WHERE w.proposal_id IS NOT DISTINCT FROM r.proposal_id) AS withdrawn
    FROM reviews r
)
SELECT challenge, count(*) FILTER (NOT withdrawn) AS standing_reviews, count(*) FILTER (withdrawn) AS withdrawn_reviews,
       avg(score) FILTER (NOT withdrawn) AS mean_score
FROM flagged
WHERE challenge IS NOT NULL
GROUP BY challenge
