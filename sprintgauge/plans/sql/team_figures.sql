-- The figures of every manager and sprint, active or not.
-- uses: team_issues, tidy_plan
SELECT
    sprint_name,
    min(sprint_start_date) AS sprint_start_date,
    max(sprint_end_date) AS sprint_end_date,
    manager AS manager_name,
    any_value(planned) AS team_capacity,
    sum(points) AS assigned_points,
    if(assigned_points > 0, round(count(*) FILTER (done) / assigned_points * 100, 2), 0) AS team_efficiency,
    if(team_capacity > 0, round(assigned_points / team_capacity * 100, 2), 0) AS team_capacity_utilization,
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
    CASE
        WHEN assigned_points > team_capacity THEN 'OVERALLOCATED'
        WHEN assigned_points < team_capacity * 0.7 THEN 'UNDERALLOCATED'
        ELSE 'BALANCED'
    END AS team_allocation_status,
    if(assigned_points < team_capacity * 0.7, team_capacity - assigned_points, 0) AS unused_capacity
FROM team_issues
JOIN (SELECT manager, sprint_name, sum(capacity) AS planned FROM tidy_plan GROUP BY ALL) USING (manager, sprint_name)
GROUP BY manager, sprint_name
