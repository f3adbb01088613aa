-- uses: sprint_issues
SELECT
    project, sprint_name, sprint_end,
    row_number() OVER series AS sprint_number,
    completed_issues, velocity,
    avg(velocity) OVER (series ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS trailing_velocity,
    velocity - lag(velocity) OVER series AS velocity_change
FROM (
    SELECT
        project, sprint_name,
        max(sprint_end_date) AS sprint_end,
        count(*) FILTER (done) AS completed_issues,
        coalesce(sum(points) FILTER (done), 0) AS velocity
    FROM sprint_issues
    GROUP BY project, sprint_name
)
WHERE sprint_end <= TIMESTAMP '2025-05-08'
WINDOW series AS (PARTITION BY project ORDER BY sprint_end, sprint_name)
