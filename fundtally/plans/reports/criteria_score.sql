-- Average review scores per challenge, without withdrawn proposals.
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
),
per_proposal AS (
    SELECT challenge, round_even(sum(round_even(score * 6e6, 0)) / 6e6 / count(score) * 100, 0) / 100 AS rating
    FROM standing_reviews
    WHERE proposal_id IS NOT NULL AND idea_title IS NOT NULL
    GROUP BY proposal_id, idea_title, challenge
),
overall AS (
    SELECT challenge, round_even(sum(round_even(rating * 6e6, 0)) / 6e6 / count(rating) * 100, 0) / 100 AS mean
    FROM per_proposal GROUP BY ALL
)
SELECT challenge, any_value(mean) AS avg_overall,
       round_even(sum(round_even(score * 6e6, 0)) / 6e6 / count(score) * 100, 0) / 100 AS avg_overall_raw,
       round_even(sum(round_even(impact * 6e6, 0)) / 6e6 / count(impact) * 100, 0) / 100 AS avg_impact,
       round_even(sum(round_even(feasibility * 6e6, 0)) / 6e6 / count(feasibility) * 100, 0) / 100
           AS avg_feasibility,
       round_even(sum(round_even(auditability * 6e6, 0)) / 6e6 / count(auditability) * 100, 0) / 100
           AS avg_auditability
FROM standing_reviews LEFT JOIN overall USING (challenge)
WHERE challenge IS NOT NULL
GROUP BY challenge
