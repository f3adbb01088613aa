-- uses: team_figures, team_issues
WITH overallocated AS (
    SELECT manager, sprint_name
    FROM team_issues
    GROUP BY manager, sprint_name, assignee, email
    HAVING sum(points) > max(capacity)
)
SELECT
    sprint_name, manager_name, team_capacity, assigned_points, total_issues_count, completed_issues_count,
    team_efficiency, team_allocation_status,
    (
        SELECT count(*) FROM overallocated o WHERE o.manager = t.manager_name AND o.sprint_name = t.sprint_name
    ) AS overallocated_count
FROM team_figures t
WHERE sprint_name = (
    SELECT min(sprint_name)
    FROM issue_snapshots
    WHERE sprint_end_date = (SELECT max(sprint_end_date) FROM issue_snapshots WHERE sprint_name IS NOT NULL)
)
