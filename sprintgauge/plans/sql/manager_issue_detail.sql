SELECT DISTINCT ON (manager, issue_key, sprint_name)
    manager, issue_key, sprint_name, snapshot_id, assignee, status, current_manager,
    coalesce(current_manager = manager, false) AS still_owned
FROM (
    SELECT *, first_value(manager) OVER newest_first AS current_manager
    FROM issue_snapshots
    WHERE backlog = 'N'
    WINDOW newest_first AS (PARTITION BY issue_key, sprint_name ORDER BY execution_timestamp DESC, snapshot_id DESC)
)
WHERE manager IS NOT NULL
ORDER BY execution_timestamp DESC, snapshot_id DESC
