-- Unfunded proposals that are rated above funded ones of their challenge.
WITH decided AS (
    SELECT p.challenge, p.proposal_id, max(rating) AS rating, bool_or(status = 'FUNDED') AS funded
    FROM proposals p JOIN voting_results v ON p.proposal_id = v.internal_id
    WHERE NOT isnan(rating) AND status IN ('FUNDED', 'NOT_FUNDED')
    GROUP BY ALL
)
SELECT challenge, u.proposal_id, u.rating,
       count(*) FILTER (f.rating < u.rating) AS funded_below, count(*) AS funded_total
FROM decided u JOIN decided f USING (challenge)
WHERE f.funded AND NOT u.funded
GROUP BY ALL
HAVING funded_below > 0
