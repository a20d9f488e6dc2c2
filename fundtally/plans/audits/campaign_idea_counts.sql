-- Listed, active, repeated and stray ideas per campaign.
WITH pages AS (
    SELECT campaign_id, page, count(*) AS size FROM ideas GROUP BY ALL
),
full_run AS (
    SELECT campaign_id, page FROM pages
    WHERE size = 50 AND page >= 0
    QUALIFY page = row_number() OVER (PARTITION BY campaign_id ORDER BY page) - 1
),
ends AS (
    SELECT campaign_id, count(f.page)::INT AS last_page
    FROM (SELECT DISTINCT campaign_id FROM pages) LEFT JOIN full_run f USING (campaign_id)
    GROUP BY ALL
),
marked AS (
    SELECT *, page BETWEEN 0 AND last_page AS in_list FROM ideas JOIN ends USING (campaign_id)
)
SELECT campaign_id, last_page, count(*) FILTER (in_list) AS listed,
       count(*) FILTER (in_list AND stage_label = 'Assess QA') AS active,
       count(idea_id) FILTER (in_list) - count(DISTINCT idea_id) FILTER (in_list) AS repeats,
       count(*) FILTER (NOT in_list) AS ignored
FROM marked
GROUP BY ALL
