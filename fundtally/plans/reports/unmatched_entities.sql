-- The list rows for which the catalog or the map has no entry.
WITH catalog_entries AS (
    SELECT * FROM proposal_catalog QUALIFY row_number() OVER (PARTITION BY id ORDER BY pos) = 1
),
map_entries AS (
    SELECT * FROM challenge_map QUALIFY row_number() OVER (PARTITION BY id ORDER BY pos) = 1
)
SELECT row_no, proposal_id, category, if(c.id IS NULL, 'proposal_not_found', 'challenge_not_found') AS reason
FROM entities e
LEFT JOIN catalog_entries c ON c.id = e.proposal_id
LEFT JOIN map_entries m ON m.id = c.category
WHERE m.id IS NULL
