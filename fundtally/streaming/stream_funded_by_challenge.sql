-- Approved and funded proposals per challenge, once all votes have arrived.
WITH pairs AS (
    SELECT p.challenge, if(isnan(p.rating), NULL, p.rating) AS rating, v.status, v.meets_approval_threshold
    FROM proposals p JOIN voting_results v ON p.proposal_id = v.internal_id
)
SELECT challenge, count(*) AS voted, count(*) FILTER (meets_approval_threshold = 'YES') AS approved,
       count(*) FILTER (status = 'FUNDED') AS funded, avg(rating) FILTER (status = 'FUNDED') AS funded_mean
FROM pairs
GROUP BY challenge
