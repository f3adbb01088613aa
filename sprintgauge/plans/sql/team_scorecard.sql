-- uses: scorecard_states, scorecard_members
WITH people AS (
    SELECT
        manager,
        count(*) FILTER (individual_allocation_status = 'OVERALLOCATED') AS overallocated,
        list(
            struct_pack(
                individual_name, email, capacity_points, assigned_points, completed_story_points,
                rate_of_completion, individual_allocation_status
            )
            ORDER BY rate_of_completion DESC, individual_name NULLS FIRST, email NULLS FIRST
        ) AS ranked
    FROM scorecard_members
    GROUP BY manager
)
SELECT
    sprint_name,
    min(sprint_start_date) AS sprint_start_date,
    max(sprint_end_date) AS sprint_end_date,
    manager AS manager_name,
    any_value(distinct_total) AS team_capacity,
    sum(points) AS assigned_points,
    if(assigned_points > 0, round(sum(if(done, points, 0)) / assigned_points * 100, 2), 0) AS team_efficiency,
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
    if(assigned_points < team_capacity * 0.7, team_capacity - assigned_points, 0) AS unused_capacity,
    coalesce(any_value(overallocated), 0) AS overallocated_individuals_count,
    coalesce(any_value(ranked), []) AS team_members_performance
FROM scorecard_states
LEFT JOIN (SELECT manager, sum(DISTINCT capacity) AS distinct_total FROM scorecard_states GROUP BY ALL) USING (manager)
LEFT JOIN people USING (manager)
GROUP BY manager, sprint_name
