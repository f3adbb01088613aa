-- uses: tidy_snapshots
SELECT DISTINCT ON (issue_key) *
FROM tidy_snapshots
ORDER BY execution_timestamp DESC, snapshot_id DESC
