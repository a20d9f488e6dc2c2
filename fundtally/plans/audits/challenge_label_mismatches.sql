-- Reviews whose typed challenge is not the one the catalog gives.
WITH catalog_entries AS (
    SELECT * FROM proposal_catalog QUALIFY row_number() OVER (PARTITION BY id ORDER BY pos) = 1
),
map_entries AS (
    SELECT * FROM challenge_map QUALIFY row_number() OVER (PARTITION BY id ORDER BY pos) = 1
)
SELECT m.title AS expected_challenge, a.challenge AS typed_challenge,
       count(*) AS reviews, count(DISTINCT a.proposal_id) AS proposal_count
FROM assessments a
JOIN catalog_entries c ON c.id = a.proposal_id
JOIN map_entries m ON m.id = c.category
WHERE m.title IS NOT NULL AND a.challenge IS DISTINCT FROM m.title
GROUP BY ALL
