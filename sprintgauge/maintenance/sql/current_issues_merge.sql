-- uses: tidy_snapshots
SELECT DISTINCT ON (issue_key, sprint_name)
    issue_key, sprint_name, snapshot_id, execution_timestamp, status, backlog, member_id, story_points,
    min(execution_timestamp) OVER issue AS first_seen,
    count(*) OVER issue AS snapshots
FROM tidy_snapshots
WINDOW issue AS (PARTITION BY issue_key, sprint_name)
ORDER BY execution_timestamp DESC, snapshot_id DESC
