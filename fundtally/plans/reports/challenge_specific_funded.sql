-- Number, extremes and mean of the ratings of each challenge's funded proposals.
-- Means are summed in whole units of 1/6e6, so that rounding ties do not depend on row order.
WITH pairs AS (
    SELECT p.challenge, if(isnan(p.rating), NULL, p.rating) AS rating, v.status, v.meets_approval_threshold
    FROM proposals p JOIN voting_results v ON p.proposal_id = v.internal_id
)
SELECT challenge, count(rating) AS funded_count,
       round_even(max(rating) * 100, 0) / 100 AS high,
       round_even(min(rating) * 100, 0) / 100 AS low,
       round_even(sum(round_even(rating * 6e6, 0)) / 6e6 / count(rating) * 100, 0) / 100 AS avg_score
FROM pairs
WHERE status = 'FUNDED' AND challenge IS NOT NULL
GROUP BY challenge
