-- Review counts and mean scores per challenge, per fund and overall.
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
first_per_title AS (
    SELECT * FROM challenge_map QUALIFY row_number() OVER (PARTITION BY title ORDER BY pos) = 1
)
SELECT CASE grouping(group_id, challenge) WHEN 0 THEN 'challenge' WHEN 1 THEN 'fund' ELSE 'all' END AS grain,
       group_id, challenge, count(*) AS reviews, count(DISTINCT proposal_id) AS proposal_count,
       count(DISTINCT assessor_id) AS assessor_count, avg(score) AS mean_score
FROM standing_reviews LEFT JOIN first_per_title ON title = challenge
WHERE challenge IS NOT NULL
GROUP BY ROLLUP (group_id, challenge)
