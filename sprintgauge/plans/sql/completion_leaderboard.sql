-- uses: member_points_performance
SELECT
    *,
    row_number() OVER (PARTITION BY manager ORDER BY position) AS team_position,
    CASE WHEN completion_rate < 70 THEN 'danger' WHEN completion_rate < 90 THEN 'warning' ELSE 'success' END AS band
FROM (
    SELECT
        manager, assignee, email, completion_rate,
        row_number() OVER (ORDER BY completion_rate DESC, assignee, email NULLS FIRST, manager) AS position
    FROM member_points_performance
)
