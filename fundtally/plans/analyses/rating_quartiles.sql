-- Exact quartiles and standard deviation of each challenge's review scores.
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
SELECT challenge, count(*) AS scored_reviews, quantile_cont(score, 0.25) AS q1,
       quantile_cont(score, 0.5) AS median_score, quantile_cont(score, 0.75) AS q3, stddev_samp(score) AS score_sd
FROM standing_reviews
WHERE challenge IS NOT NULL AND score IS NOT NULL
GROUP BY challenge
