-- The proposals that are funded though withdrawn or unapproved, or have several vote rows.
WITH tallies AS (
    SELECT internal_id, count(*) AS vote_rows, count(*) FILTER (status = 'FUNDED') AS funded_rows,
           count(*) FILTER (status = 'FUNDED' AND internal_id IN (SELECT proposal_id FROM withdrawals)) > 0
               AS funded_withdrawn,
           count(*) FILTER (status = 'FUNDED' AND meets_approval_threshold IS DISTINCT FROM 'YES') > 0
               AS funded_unapproved,
           count(DISTINCT status) > 1 AS conflicting
    FROM voting_results
    WHERE internal_id IS NOT NULL
    GROUP BY internal_id
)
SELECT * FROM tallies WHERE vote_rows > 1 OR funded_withdrawn OR funded_unapproved OR conflicting
