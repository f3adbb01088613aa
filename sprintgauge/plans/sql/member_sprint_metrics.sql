-- uses: planned_issue_rows
SELECT
    sprint_name, assignee, email, manager,
    max(capacity) AS individual_capacity,
    sum(points) AS assigned_points,
    count(DISTINCT issue_key) AS total_issues_count,
    count(*) FILTER (done) AS completed_issues_count,
    if(assigned_points > 0, round(completed_issues_count / assigned_points * 100, 2), 0) AS completion_rate,
    count(*) FILTER (priority IN ('Highest', 'Very High', 'High')) AS high_priority_count,
    count(*) FILTER (priority = 'Medium') AS medium_priority_count,
    count(*) FILTER (priority IN ('Lowest', 'Low')) AS low_priority_count,
    count(*) FILTER (issue_type = 'Story') AS stories_count,
    count(*) FILTER (issue_type = 'Task') AS tasks_count,
    count(*) FILTER (issue_type = 'Bug') AS bugs_count,
    count(issue_type) - stories_count - tasks_count - bugs_count AS others_count
FROM planned_issue_rows
GROUP BY sprint_name, assignee, email, manager
