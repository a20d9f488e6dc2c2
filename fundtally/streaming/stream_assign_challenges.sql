-- Each list row with its challenge and the outcome of the lookups.
WITH catalog_entries AS (
    SELECT * FROM proposal_catalog QUALIFY row_number() OVER (PARTITION BY id ORDER BY pos) = 1
),
map_entries AS (
    SELECT * FROM challenge_map QUALIFY row_number() OVER (PARTITION BY id ORDER BY pos) = 1
)
SELECT row_no, proposal_id, kind, coalesce(m.title, '') AS challenge,
       CASE
           WHEN c.id IS NULL THEN 'proposal_not_found' WHEN m.id IS NULL THEN 'challenge_not_found' ELSE 'matched'
       END AS outcome
FROM entities e
LEFT JOIN catalog_entries c ON c.id = e.proposal_id
LEFT JOIN map_entries m ON m.id = c.category
