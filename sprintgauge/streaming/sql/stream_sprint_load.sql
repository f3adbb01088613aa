-- uses: sprint_metrics
SELECT
    sprint_name, team_capacity, assigned_points, total_issues_count, completed_issues_count, scope_creep,
    team_capacity_utilization, team_allocation_status
FROM sprint_metrics
