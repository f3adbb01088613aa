-- An issue's first snapshot, and each later one whose status differs from the one before.
SELECT
    issue_key, execution_timestamp, project, status,
    lag(status) OVER timeline AS previous_status,
    row_number() OVER timeline = 1 AS is_first
FROM (SELECT DISTINCT ON (issue_key, execution_timestamp) * FROM issue_snapshots ORDER BY snapshot_id DESC)
WINDOW timeline AS (PARTITION BY issue_key ORDER BY execution_timestamp)
QUALIFY is_first OR status IS DISTINCT FROM previous_status
