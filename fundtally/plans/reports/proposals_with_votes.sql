-- The score sheet with the vote outcomes beside it.
SELECT p.proposal_id, p.challenge, if(isnan(p.rating), NULL, p.rating) AS rating, v.proposal_id AS chain_proposal_id,
       v.challenge AS challenge_voting, v.status, v.meets_approval_threshold, v.internal_id IS NOT NULL AS has_vote
FROM proposals p LEFT JOIN voting_results v ON p.proposal_id = v.internal_id
