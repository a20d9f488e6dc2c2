-- Approved and funded proposals overall.
WITH pairs AS (
    SELECT p.challenge, if(isnan(p.rating), NULL, p.rating) AS rating, v.status, v.meets_approval_threshold
    FROM proposals p JOIN voting_results v ON p.proposal_id = v.internal_id
)
SELECT count(*) FILTER (meets_approval_threshold = 'YES') AS approved,
       count(*) FILTER (status = 'FUNDED') AS funded_all,
       count(*) FILTER (status = 'FUNDED' AND challenge IS DISTINCT FROM 'Challenge Setting') AS funded_regular,
       count(*) FILTER (status = 'FUNDED' AND challenge = 'Challenge Setting') AS funded_challenge_setting
FROM pairs
