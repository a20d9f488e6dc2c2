-- Means of the best 10% and 20% of each challenge's ratings, and their extremes.
-- Means are summed in whole units of 1/6e6, so that rounding ties do not depend on row order.
WITH standing_proposals AS (
    SELECT proposal_id, challenge, if(isnan(rating), NULL, rating) AS rating
    FROM proposals p ANTI JOIN withdrawals w ON p.proposal_id IS NOT DISTINCT FROM w.proposal_id
    WHERE challenge IS NOT NULL
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY challenge ORDER BY rating DESC NULLS LAST, proposal_id) AS rank_no,
           count(*) OVER (PARTITION BY challenge) AS n
    FROM standing_proposals
),
tops AS (
    SELECT *,
           CASE WHEN rank_no <= round_even(n / 10, 0) THEN rating END AS tenth,
           CASE WHEN rank_no <= round_even(n / 5, 0) THEN rating END AS fifth
    FROM ranked
)
SELECT challenge,
       round_even(sum(round_even(tenth * 6e6, 0)) / 6e6 / count(tenth) * 100, 0) / 100 AS top_10,
       round_even(sum(round_even(fifth * 6e6, 0)) / 6e6 / count(fifth) * 100, 0) / 100 AS top_20,
       max(rating) AS highest, min(rating) AS lowest
FROM tops
WHERE n >= (SELECT CASE WHEN max(n) >= 6 THEN 6 WHEN max(n) >= 3 THEN 3 ELSE 1 END FROM ranked)
GROUP BY challenge
