-- Review counts and mean scores per challenge, once all reviews have arrived.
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
standing_reviews AS (
    SELECT * FROM reviews r ANTI JOIN withdrawals w ON r.proposal_id IS NOT DISTINCT FROM w.proposal_id
)
SELECT challenge, count(*) AS reviews, count(impact) AS valid_reviews, avg(score) AS avg_score,
       avg(impact) AS avg_impact, avg(feasibility) AS avg_feasibility, avg(auditability) AS avg_auditability
FROM standing_reviews
WHERE challenge IS NOT NULL
GROUP BY challenge
