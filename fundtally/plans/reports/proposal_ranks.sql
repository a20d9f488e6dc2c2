-- Each standing proposal's rank within its challenge.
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
)
SELECT challenge, rank_no, proposal_id, rating, n AS challenge_size,
       rank_no <= round_even(n / 10, 0) AS in_top_10, rank_no <= round_even(n / 5, 0) AS in_top_20
FROM ranked
