-- Where the logged crawl of each mapped campaign stops, and why.
WITH readable AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM api_responses
    WHERE endpoint = 'ideas' AND status = 200 AND campaign_id IS NOT NULL AND json_type(doc) = 'ARRAY'
),
pages AS (
    SELECT campaign_id, page, doc, json_array_length(doc)::BIGINT AS size FROM readable
    WHERE page IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY campaign_id, page ORDER BY fetched_at DESC, response_id DESC) = 1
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
progress AS (
    SELECT campaign_id, coalesce(last_page, 0) AS stop_page, bool_or(page = last_page) AS complete,
           count(*) FILTER (page > last_page) AS later_pages,
           coalesce(sum(size) FILTER (page BETWEEN 0 AND last_page), 0)::BIGINT AS idea_count
    FROM (SELECT DISTINCT id AS campaign_id FROM challenge_map WHERE id IS NOT NULL)
    LEFT JOIN ends USING (campaign_id)
    LEFT JOIN pages USING (campaign_id)
    GROUP BY ALL
)
SELECT campaign_id,
       CASE
           WHEN complete THEN 'complete' WHEN later_pages > 0 THEN 'gap'
           WHEN stop_page = 0 THEN 'not_started' ELSE 'stopped'
       END AS state,
       stop_page, later_pages, idea_count
FROM progress
