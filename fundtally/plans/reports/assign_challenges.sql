-- Each list row with the title of its proposal's challenge.
WITH catalog_entries AS (
    SELECT * FROM proposal_catalog QUALIFY row_number() OVER (PARTITION BY id ORDER BY pos) = 1
),
map_entries AS (
    SELECT * FROM challenge_map QUALIFY row_number() OVER (PARTITION BY id ORDER BY pos) = 1
)
SELECT row_no, proposal_id, kind, note, coalesce(m.title, '') AS challenge
FROM entities e
LEFT JOIN catalog_entries c ON c.id = e.proposal_id
LEFT JOIN map_entries m ON m.id = c.category
