-- Each campaign's ideas at every step from submission to funding.
WITH steps AS (
    SELECT campaign_id, idea_id,
           EXISTS (FROM assessments WHERE proposal_id = idea_id) AS is_reviewed,
           NOT EXISTS (FROM withdrawals WHERE proposal_id = idea_id) AS stands,
           EXISTS (FROM voting_results WHERE internal_id = idea_id AND meets_approval_threshold = 'YES') AS is_approved,
           EXISTS (FROM voting_results WHERE internal_id = idea_id AND status = 'FUNDED') AS is_funded
    FROM (SELECT DISTINCT campaign_id, idea_id FROM ideas)
)
SELECT campaign_id, count(idea_id) AS submitted,
       count(*) FILTER (is_reviewed) AS reviewed,
       count(*) FILTER (is_reviewed AND stands) AS standing,
       count(*) FILTER (is_reviewed AND stands AND is_approved) AS approved,
       count(*) FILTER (is_reviewed AND stands AND is_approved AND is_funded) AS funded
FROM steps
GROUP BY campaign_id
