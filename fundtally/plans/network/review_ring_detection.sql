-- The people whose repeated favours lead, directly or through others, back to themselves.
WITH RECURSIVE reviews AS (
    SELECT proposal_id, assessor_id,
           list_avg(list_filter([impact, feasibility, auditability], lambda r: NOT isnan(r))) AS score
    FROM (
        SELECT proposal_id, assessor_id, impact, feasibility, auditability FROM assessments
        UNION ALL
        SELECT proposal_id, assessor_id, impact, feasibility, auditability FROM peer_reviews
    )
),
authors AS (
    SELECT idea_id AS proposal_id, author_id FROM ideas
    QUALIFY row_number() OVER (PARTITION BY idea_id ORDER BY campaign_id, page, slot) = 1
),
marks AS (
    SELECT proposal_id, assessor_id, author_id, avg(score) AS mark
    FROM reviews JOIN authors USING (proposal_id)
    WHERE score IS NOT NULL AND assessor_id != author_id
    GROUP BY ALL
),
gaps AS (
    SELECT assessor_id, author_id, mark - avg(mark) OVER (
        PARTITION BY proposal_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    ) AS gap
    FROM marks
),
favours AS (
    SELECT assessor_id AS giver, author_id AS taker, count(gap) AS gaps, sum(gap) AS total FROM gaps
    GROUP BY ALL HAVING count(gap) >= 2 AND avg(gap) >= 0.5 - 1e-9
),
chains AS (
    SELECT giver, taker FROM favours
    UNION
    SELECT chains.giver, favours.taker FROM chains JOIN favours ON favours.giver = chains.taker
),
mutual AS (SELECT giver, taker FROM chains INTERSECT SELECT taker, giver FROM chains)
SELECT giver AS person_id, min(taker) AS ring_id, count(*) AS ring_size, count(gaps) AS favoured,
       sum(total) / sum(gaps) AS mean_gap
FROM mutual LEFT JOIN favours USING (giver, taker)
GROUP BY giver
