-- The lookup keys that have entries with different values.
WITH entries AS (
    SELECT 'title_to_id' AS lookup_name, title AS lookup_key, id::VARCHAR AS found, pos FROM challenge_map
    UNION ALL SELECT 'id_to_title', id::VARCHAR, title, pos FROM challenge_map
    UNION ALL SELECT 'id_to_category', id::VARCHAR, category::VARCHAR, pos FROM proposal_catalog
)
SELECT lookup_name, lookup_key, count(*) AS entry_count,
       count(DISTINCT found) + bool_or(found IS NULL)::INT AS value_count,
       first(found ORDER BY pos) AS first_match, last(found ORDER BY pos) AS last_match
FROM entries
WHERE lookup_key IS NOT NULL
GROUP BY ALL
HAVING value_count > 1
