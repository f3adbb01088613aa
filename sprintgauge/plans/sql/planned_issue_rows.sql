-- uses: eligible_snapshots, active_sprints
SELECT DISTINCT ON (issue_key, sprint_name)
    issue_key, sprint_name, snapshot_id, sprint_start_date, sprint_end_date, person, assignee, email, manager,
    points, capacity, status, done, priority, issue_type, created
FROM eligible_snapshots SEMI JOIN active_sprints USING (sprint_name)
ORDER BY execution_timestamp DESC, snapshot_id DESC
