-- uses: team_issues, active_sprints
SELECT
    manager, assignee AS individual_name, email,
    max(capacity) AS capacity_points,
    sum(points) AS assigned_points,
    sum(if(done, points, 0)) AS completed_story_points,
    CASE
        WHEN assigned_points > capacity_points THEN 'OVERALLOCATED'
        WHEN assigned_points < capacity_points * 0.7 THEN 'UNDERALLOCATED'
        ELSE 'BALANCED'
    END AS individual_allocation_status
FROM team_issues JOIN active_sprints USING (sprint_name)
GROUP BY manager, assignee, email
