-- Agreement between different assessors' ratings of the same proposal, pair by pair.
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
),
ratings AS (
    SELECT challenge, proposal_id, assessor_id, criterion, rating
    FROM standing_reviews UNPIVOT (rating FOR criterion IN (impact, feasibility, auditability))
)
SELECT challenge, criterion, count(*) AS comparisons, avg((a.rating = b.rating)::INT) AS agreement,
       avg(abs(a.rating - b.rating)) AS mean_gap
FROM ratings a JOIN ratings b USING (challenge, proposal_id, criterion)
WHERE a.assessor_id < b.assessor_id
GROUP BY ALL
