-- The assessors who wrote at least a thousandth of all attributed reviews.
SELECT assessor_id, count(*) AS reviews, (sum(count(*)) OVER ())::BIGINT AS total_reviews
FROM assessments
WHERE assessor_id IS NOT NULL
GROUP BY assessor_id
QUALIFY reviews * 1000 >= total_reviews
