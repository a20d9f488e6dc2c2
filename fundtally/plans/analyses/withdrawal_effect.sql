-- What withdrawals take from each challenge.
WITH flagged AS (
    SELECT challenge, if(isnan(rating), NULL, rating) AS rating,
           EXISTS (FROM withdrawals w WHERE w.proposal_id IS NOT DISTINCT FROM p.proposal_id) AS withdrawn
    FROM proposals p
    WHERE challenge IS NOT NULL
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY challenge ORDER BY rating DESC NULLS LAST)
               <= round_even(count(*) OVER (PARTITION BY challenge) / 10, 0) AS top_of_all,
           row_number() OVER (PARTITION BY challenge, withdrawn ORDER BY rating DESC NULLS LAST)
               <= round_even(count(*) OVER (PARTITION BY challenge, withdrawn) / 10, 0) AS top_of_its_kind
    FROM flagged
),
lost AS (
    SELECT challenge, count(*) AS reviews
    FROM assessments a SEMI JOIN withdrawals w ON a.proposal_id IS NOT DISTINCT FROM w.proposal_id
    GROUP BY ALL
)
SELECT challenge, count(*) AS proposal_rows, count(*) FILTER (withdrawn) AS withdrawn_rows,
       coalesce(any_value(reviews), 0) AS lost_reviews,
       avg(rating) FILTER (top_of_all) AS top_10_before,
       avg(rating) FILTER (top_of_its_kind AND NOT withdrawn) AS top_10_after
FROM ranked LEFT JOIN lost USING (challenge)
GROUP BY challenge
