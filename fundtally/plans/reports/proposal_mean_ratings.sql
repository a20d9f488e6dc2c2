-- The rounded mean score of each standing proposal.
-- Means are summed in whole units of 1/6e6, so that rounding ties do not depend on row order.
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
SELECT proposal_id, idea_title, challenge, count(*) AS reviews, count(score) AS scored_reviews,
       round_even(sum(round_even(score * 6e6, 0)) / 6e6 / count(score) * 100, 0) / 100 AS final_rating
FROM standing_reviews
WHERE proposal_id IS NOT NULL AND idea_title IS NOT NULL AND challenge IS NOT NULL
GROUP BY ALL
