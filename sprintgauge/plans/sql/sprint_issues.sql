-- uses: tidy_snapshots
SELECT DISTINCT ON (issue_key, sprint_name) *
FROM tidy_snapshots
WHERE backlog = 'N' AND sprint_name IS NOT NULL
ORDER BY execution_timestamp DESC, snapshot_id DESC
