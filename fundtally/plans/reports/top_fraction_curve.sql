-- Mean and cut-off rating of each challenge's best 5%, 10%, 20% and 50%.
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
    SELECT *, round_even(n * top_percent / 100, 0)::BIGINT AS k, if(rank_no <= k, rating, NULL) AS taken
    FROM (SELECT *, unnest([5, 10, 20, 50]) AS top_percent FROM ranked)
)
SELECT challenge, top_percent, k, count(taken) AS rated, avg(taken) AS mean_rating, min(taken) AS cutoff_rating
FROM tops
GROUP BY ALL
