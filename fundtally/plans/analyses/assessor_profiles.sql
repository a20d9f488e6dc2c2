-- Each assessor's scores against those of others on the same proposals.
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
pairs AS (
    SELECT proposal_id, assessor_id, avg(score) AS score FROM reviews
    WHERE proposal_id IS NOT NULL AND assessor_id IS NOT NULL AND score IS NOT NULL
    GROUP BY ALL
),
with_peers AS (
    SELECT own.*, avg(peer.score) FILTER (peer.assessor_id <> own.assessor_id) AS peer_score
    FROM pairs own JOIN pairs peer USING (proposal_id)
    GROUP BY ALL
)
SELECT assessor_id, count(*) AS proposal_count, avg(score) AS mean_score, count(peer_score) AS compared,
       avg(score) FILTER (peer_score IS NOT NULL) AS own_mean, avg(peer_score) AS peer_mean,
       avg(abs(score - peer_score)) AS mean_gap
FROM with_peers
GROUP BY assessor_id
