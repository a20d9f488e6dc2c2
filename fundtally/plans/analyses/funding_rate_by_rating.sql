-- Approval and funding per quarter-point band of ratings.
WITH pairs AS (
    SELECT p.challenge, if(isnan(p.rating), NULL, p.rating) AS rating, v.status, v.meets_approval_threshold
    FROM proposals p JOIN voting_results v ON p.proposal_id = v.internal_id
),
bands AS (
    SELECT if(rating BETWEEN 1 AND 5, floor(rating * 4) / 4, NULL) AS rating_band, count(*) AS voted,
           count(*) FILTER (meets_approval_threshold = 'YES') AS approved, count(*) FILTER (status = 'FUNDED') AS funded
    FROM pairs GROUP BY ALL
)
SELECT *, funded / voted AS funded_rate,
       (SELECT sum(funded) / sum(voted) FROM bands h WHERE h.rating_band >= b.rating_band) AS funded_rate_at_or_above
FROM bands b
