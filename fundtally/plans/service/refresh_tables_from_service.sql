WITH RECURSIVE
wanted AS (SELECT DISTINCT id AS campaign_id FROM challenge_map WHERE id IS NOT NULL),
attempts AS (
    FROM crawl_responses
    QUALIFY row_number() OVER (
        PARTITION BY endpoint, campaign_id, CASE endpoint WHEN 'ideas' THEN page END ORDER BY response_id) <= 16),
answers AS (
    SELECT endpoint, campaign_id, page, fetched_at, CASE status WHEN 200 THEN try_cast(body AS JSON) END AS document
    FROM attempts WHERE status IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY endpoint, campaign_id, CASE endpoint WHEN 'ideas' THEN page END ORDER BY response_id) = 1),
pages AS (
    SELECT *, CASE json_type(document) WHEN 'ARRAY' THEN json_array_length(document) END AS size
    FROM answers WHERE endpoint = 'ideas'),
asked AS (
    SELECT campaign_id, 0 AS page FROM wanted
    UNION ALL
    SELECT campaign_id, page + 1 FROM asked JOIN pages USING (campaign_id, page) WHERE size = 50),
crawls AS (
    SELECT campaign_id, count(endpoint) AS answers, coalesce(bool_or(size != 50), false) AS complete, sum(size) AS ideas,
        sum(len(list_filter(json_extract_string(document, '$[*].stageLabel'), lambda s: s = 'Assess QA'))) AS active
    FROM asked LEFT JOIN pages USING (campaign_id, page) GROUP BY 1),
saved AS (
    SELECT campaign_id, count(*) AS ideas, count(*) FILTER (stage_label = 'Assess QA') AS active FROM ideas GROUP BY 1)
SELECT crawls.campaign_id,
    crawls.answers + (fetched.endpoint IS NOT NULL)::INT AS answers,
    coalesce(json_type(document) = 'OBJECT' AND (campaigns.fetched_at IS NULL OR fetched.fetched_at > campaigns.fetched_at),
        false) AS document_replaced,
    CASE WHEN document_replaced THEN (document ->> 'commentCount')::BIGINT ELSE campaigns.comment_count END AS comment_count,
    complete AS ideas_replaced,
    coalesce(CASE WHEN complete THEN crawls.ideas ELSE saved.ideas END, 0)::BIGINT AS idea_rows,
    coalesce(CASE WHEN complete THEN crawls.active ELSE saved.active END, 0)::BIGINT AS active_rows
FROM crawls
LEFT JOIN answers AS fetched ON fetched.endpoint = 'campaign' AND fetched.campaign_id = crawls.campaign_id
LEFT JOIN campaigns ON campaigns.campaign_id = crawls.campaign_id
LEFT JOIN saved ON saved.campaign_id = crawls.campaign_id
