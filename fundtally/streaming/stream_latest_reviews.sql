-- Each assessor's latest review of each proposal, once all reviews have arrived.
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
)
SELECT proposal_id, assessor_id, submitted_at, impact, feasibility, auditability
FROM reviews
WHERE proposal_id IS NOT NULL AND assessor_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY proposal_id, assessor_id
    ORDER BY submitted_at DESC NULLS LAST, received_at DESC,
             impact DESC NULLS LAST, feasibility DESC NULLS LAST, auditability DESC NULLS LAST
) = 1
