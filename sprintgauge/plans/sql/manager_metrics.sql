-- uses: team_issues, tidy_plan, active_sprints
SELECT
    manager,
    any_value(planned) AS team_capacity,
    sum(points) AS assigned_points,
    count(DISTINCT assignee) AS team_members_count,
    count(DISTINCT issue_key) AS total_issues_count,
    count(*) FILTER (done) AS completed_issues_count,
    count(*) FILTER (priority IN ('Highest', 'Very High', 'High')) AS high_priority_count,
    count(*) FILTER (priority = 'Medium') AS medium_priority_count,
    count(*) FILTER (priority IN ('Lowest', 'Low')) AS low_priority_count,
    count(*) FILTER (issue_type = 'Story') AS stories_count,
    count(*) FILTER (issue_type = 'Task') AS tasks_count,
    count(*) FILTER (issue_type = 'Bug') AS bugs_count,
    count(issue_type) - stories_count - tasks_count - bugs_count AS others_count,
    if(assigned_points > 0, round(completed_issues_count / assigned_points * 100, 2), 0) AS team_completion_rate,
    if(team_capacity > 0, round(assigned_points / team_capacity * 100, 2), 0) AS team_capacity_utilization,
    CASE
        WHEN assigned_points > team_capacity THEN 'OVERALLOCATED'
        WHEN assigned_points < team_capacity * 0.9 THEN 'UNDERALLOCATED'
        ELSE 'BALANCED'
    END AS team_allocation_status,
    if(assigned_points < team_capacity * 0.8, team_capacity - assigned_points, 0) AS unused_capacity
FROM team_issues
JOIN active_sprints USING (sprint_name)
JOIN (SELECT manager, sum(capacity) AS planned FROM tidy_plan NATURAL JOIN active_sprints GROUP BY ALL) USING (manager)
GROUP BY manager
