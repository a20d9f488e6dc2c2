-- Standing reviews per challenge at the cut-off and now.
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
early_notices AS (
    SELECT * FROM withdrawals WHERE withdrawn_at IS NULL OR withdrawn_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
),
judged AS (
    SELECT challenge, score,
           received_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
               AND NOT EXISTS (FROM early_notices w WHERE w.proposal_id IS NOT DISTINCT FROM r.proposal_id) AS stood,
           NOT EXISTS (FROM withdrawals w WHERE w.proposal_id IS NOT DISTINCT FROM r.proposal_id) AS stands
    FROM reviews r
)
SELECT challenge, count(*) FILTER (stood) AS reviews_before, count(*) FILTER (stands) AS reviews,
       avg(score) FILTER (stands) AS mean_score, bool_or(stood <> stands) AS changed
FROM judged
WHERE challenge IS NOT NULL AND (stood OR stands)
GROUP BY challenge
