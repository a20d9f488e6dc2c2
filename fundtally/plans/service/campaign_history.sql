-- The dated versions of each campaign's comment and stage counts.
WITH readable AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM api_responses
    WHERE endpoint = 'campaign' AND status = 200 AND campaign_id IS NOT NULL AND json_type(doc) = 'OBJECT'
),
documents AS (
    SELECT campaign_id, fetched_at, response_id, (doc ->> 'commentCount')::BIGINT AS comment_count,
           [{'label': s ->> 'label', 'idea_count': (s ->> 'ideaCount')::BIGINT}
            FOR s IN (doc -> 'stageStatistics')::JSON[]] AS stage_statistics
    FROM readable
),
stage_counts AS (
    SELECT *,
           coalesce(list_filter(stage_statistics, lambda s: s.label = 'Assess QA')[-1].idea_count, 0) AS active,
           coalesce(list_filter(stage_statistics, lambda s: s.label = 'Archive')[-1].idea_count, 0) AS archived
    FROM documents
),
fetches AS (
    SELECT campaign_id, fetched_at, comment_count AS comments, active, archived FROM stage_counts
    QUALIFY response_id = max(response_id) OVER (PARTITION BY campaign_id, fetched_at)
),
changes AS (
    SELECT *, (comments, active, archived) IS DISTINCT FROM
              lag((comments, active, archived)) OVER (PARTITION BY campaign_id ORDER BY fetched_at) AS changed
    FROM fetches
),
versions AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY campaign_id ORDER BY fetched_at) AS version FROM changes
)
SELECT campaign_id, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY campaign_id ORDER BY version) AS valid_to,
       comments, active, archived, count(*) AS fetches
FROM versions
GROUP BY campaign_id, version, comments, active, archived
