-- uses: current_issues
SELECT issue_key, snapshot_id, execution_timestamp, sprint_name, backlog, status, priority, assignee, story_points
FROM current_issues
