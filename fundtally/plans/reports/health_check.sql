-- Valid reviews, stage counts, comments and top-10% rating per reviewed challenge.
-- Means are summed in whole units of 1/6e6, so that rounding ties do not depend on row order.
WITH reviewed AS (
    SELECT challenge, count(if(isnan(impact), NULL, impact)) AS valid_reviews
    FROM assessments a ANTI JOIN withdrawals w ON a.proposal_id IS NOT DISTINCT FROM w.proposal_id
    WHERE challenge IS NOT NULL
    GROUP BY ALL
),
standing_proposals AS (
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
    SELECT challenge, round_even(sum(round_even(rating * 6e6, 0)) / 6e6 / count(rating) * 100, 0) / 100 AS top_10
    FROM ranked WHERE rank_no <= round_even(n / 10, 0) GROUP BY ALL
),
first_per_title AS (
    SELECT * FROM challenge_map QUALIFY row_number() OVER (PARTITION BY title ORDER BY pos) = 1
),
stage_counts AS (
    SELECT *,
           coalesce(list_filter(stage_statistics, lambda s: s.label = 'Insight sharing reserve')[-1].idea_count, 0)
               AS insights,
           coalesce(list_filter(stage_statistics, lambda s: s.label = 'Archive')[-1].idea_count, 0) AS archived,
           coalesce(list_filter(stage_statistics, lambda s: s.label = 'Governance phase')[-1].idea_count, 0)
               AS active
    FROM campaigns
)
SELECT challenge, valid_reviews,
       if(m.pos IS NULL, 0, insights) AS insights,
       if(m.pos IS NULL, 0, archived + active) AS ideas,
       if(m.pos IS NULL, 0, active) AS proposals,
       if(m.pos IS NULL, 0, comment_count) AS comments,
       top_10
FROM reviewed
LEFT JOIN tops USING (challenge)
LEFT JOIN first_per_title m ON m.title = challenge
LEFT JOIN stage_counts s ON s.campaign_id = m.id
