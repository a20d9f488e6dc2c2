-- Distinct and late reviews per challenge and day, once all reviews have arrived.
SELECT challenge, make_timestamp(epoch_us(submitted_at))::DATE AS review_day, count(*) AS reviews,
       count(*) FILTER (epoch_us(received_at) - epoch_us(submitted_at) > 86400000000) AS late_reviews
FROM (SELECT DISTINCT * FROM assessments)
WHERE challenge IS NOT NULL AND submitted_at IS NOT NULL
GROUP BY ALL
