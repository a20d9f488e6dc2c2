-- The entries of the uploaded challenge maps and proposal catalogs, in order.
WITH lists AS (
    SELECT file_id, kind, try_cast(content AS JSON) AS doc FROM upload_files
    WHERE kind IN ('challenge_map', 'proposal_catalog') AND json_type(doc) = 'ARRAY'
),
entries AS (
    SELECT *, unnest(doc::JSON[]) AS entry, (generate_subscripts(doc::JSON[], 1) - 1)::INT AS pos FROM lists
)
SELECT file_id, kind, pos, (entry ->> 'id')::BIGINT AS id,
       if(kind = 'challenge_map', entry ->> 'title', NULL) AS title,
       if(kind = 'proposal_catalog', entry ->> 'category', NULL)::BIGINT AS category,
       id IS NOT NULL AND pos = min(pos) OVER (PARTITION BY file_id, id) AS is_first
FROM entries
