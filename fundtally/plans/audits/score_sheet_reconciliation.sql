-- Each proposal's rating on the score sheet against the mean of its reviews.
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
reviewed AS (
    SELECT proposal_id, avg(score) AS review_mean, count(score) AS scored FROM reviews GROUP BY ALL
),
sheet AS (
    SELECT proposal_id, avg(if(isnan(rating), NULL, rating)) AS sheet_rating FROM proposals GROUP BY ALL
)
SELECT proposal_id, sheet_rating, review_mean, coalesce(scored, 0) AS scored_reviews,
       CASE
           WHEN sheet_rating IS NULL AND review_mean IS NULL THEN 'unrated'
           WHEN review_mean IS NULL THEN 'sheet_only'
           WHEN sheet_rating IS NULL THEN 'reviews_only'
           WHEN abs(sheet_rating - review_mean) > 0.5 + 1e-9 THEN 'differs'
           ELSE 'agrees'
       END AS verdict
FROM sheet FULL JOIN reviewed USING (proposal_id)
WHERE proposal_id IS NOT NULL
