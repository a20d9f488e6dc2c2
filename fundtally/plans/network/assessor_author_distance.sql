-- Reviews by people at most three partnerships from the author, by breadth-first search.
WITH RECURSIVE partners AS (
    SELECT author_id, unnest(contributors).id AS person_id FROM ideas
),
links (one, other) AS (
    SELECT author_id, person_id FROM partners WHERE author_id <> person_id
    UNION
    SELECT person_id, author_id FROM partners WHERE author_id <> person_id
),
authors AS (
    SELECT idea_id, author_id FROM ideas
    QUALIFY row_number() OVER (PARTITION BY idea_id ORDER BY campaign_id, page, slot) = 1
),
reach (origin, person_id, hops) AS (
    SELECT DISTINCT assessor_id, assessor_id, 0 FROM assessments
    UNION
    SELECT origin, other, hops + 1 FROM reach JOIN links ON one = person_id WHERE hops < 3
)
SELECT proposal_id, assessor_id, author_id, min(hops) AS hops
FROM assessments
JOIN authors ON idea_id = proposal_id
JOIN reach ON origin = assessor_id AND person_id = author_id
GROUP BY ALL
