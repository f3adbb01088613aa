-- uses: sprint_metrics, sprint_metrics_by_run
SELECT
    sprint_name, a.assigned_points, a.total_issues_count, a.completed_issues_count, a.team_allocation_status,
    b.assigned_points AS previous_points,
    b.completed_issues_count AS previous_completed,
    b.team_allocation_status AS previous_status,
    CASE
        WHEN previous_status IS NULL THEN 'inserted'
        WHEN a.assigned_points IS DISTINCT FROM previous_points
            OR a.total_issues_count <> b.total_issues_count
            OR a.completed_issues_count <> previous_completed
            OR a.team_allocation_status <> previous_status THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM sprint_metrics a LEFT JOIN (FROM sprint_metrics_by_run WHERE as_of > loaded_before) b USING (sprint_name)
