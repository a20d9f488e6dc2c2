-- The stages whose reported count differs from the number of listed ideas.
WITH entries AS (
    SELECT campaign_id, unnest(stage_statistics) AS entry, generate_subscripts(stage_statistics, 1) AS pos
    FROM campaigns
),
reports AS (
    SELECT campaign_id, entry.label AS stage_label, last(entry.idea_count ORDER BY pos) AS n FROM entries GROUP BY ALL
),
listings AS (
    SELECT campaign_id, stage_label, count(*) AS n FROM ideas GROUP BY ALL
)
SELECT campaign_id, stage_label, coalesce(r.n, 0) AS reported, coalesce(l.n, 0) AS listed, reported - listed AS gap,
       campaign_id IN (SELECT campaign_id FROM campaigns) AS has_document
FROM reports r FULL JOIN listings l USING (campaign_id, stage_label)
WHERE stage_label IS NOT NULL AND gap <> 0
