-- Reviews by a proposal's own author or contributors, beside everyone else's.
WITH reviews AS (
    SELECT *, list_avg([impact, feasibility, auditability]) AS score
    FROM (
        SELECT * REPLACE (
            if(isnan(impact), NULL, impact) AS impact,
            if(isnan(feasibility), NULL, feasibility) AS feasibility,
            if(isnan(auditability), NULL, auditability) AS auditability
        )
        FROM assessments
    )
),
members AS (
    SELECT *, unnest(list_distinct([author_id] || [c.id FOR c IN coalesce(contributors, [])])) AS person_id
    FROM ideas
),
insiders AS (
    SELECT idea_id, person_id, if(bool_or(person_id = author_id), 'author', 'contributor') AS person_role
    FROM members GROUP BY idea_id, person_id
)
SELECT proposal_id, person_id AS assessor_id, person_role,
       count(*) FILTER (r.assessor_id = person_id) AS reviews,
       avg(score) FILTER (r.assessor_id = person_id) AS own_score,
       avg(score) FILTER (r.assessor_id <> person_id) AS others_score
FROM insiders JOIN reviews r ON r.proposal_id = idea_id
GROUP BY proposal_id, person_id, person_role
HAVING bool_or(r.assessor_id = person_id)
