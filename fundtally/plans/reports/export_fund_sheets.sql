-- The cells of each fund's transposed sheet of funded proposals.
-- Means are summed in whole units of 1/6e6, so that rounding ties do not depend on row order.
WITH pairs AS (
    SELECT p.challenge, if(isnan(p.rating), NULL, p.rating) AS rating, v.status, v.meets_approval_threshold
    FROM proposals p JOIN voting_results v ON p.proposal_id = v.internal_id
),
report AS (
    SELECT challenge, count(rating) AS funded_count,
           round_even(max(rating) * 100, 0) / 100 AS high,
           round_even(min(rating) * 100, 0) / 100 AS low,
           round_even(sum(round_even(rating * 6e6, 0)) / 6e6 / count(rating) * 100, 0) / 100 AS avg_score
    FROM pairs
    WHERE status = 'FUNDED' AND challenge IS NOT NULL
    GROUP BY challenge
),
first_per_title AS (
    SELECT * FROM challenge_map QUALIFY row_number() OVER (PARTITION BY title ORDER BY pos) = 1
),
sheet_columns AS (
    SELECT r.*, group_id, row_number() OVER (PARTITION BY group_id ORDER BY challenge)::INT AS column_no
    FROM report r JOIN first_per_title m ON m.title = challenge
    WHERE group_id IS NOT NULL
)
SELECT group_id, unnest([1, 2, 3, 4]) AS line_no, column_no, unnest(['Count', 'High', 'Low', 'AVG Score']) AS metric,
       challenge, unnest([funded_count::DOUBLE, high, low, avg_score]) AS figure
FROM sheet_columns
