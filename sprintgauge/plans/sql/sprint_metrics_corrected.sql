-- uses: tidy_snapshots, tidy_plan, eligible_snapshots, active_sprints
WITH newest AS (
    SELECT DISTINCT ON (issue_key, sprint_name) snapshot_id
    FROM tidy_snapshots
    ORDER BY execution_timestamp DESC, snapshot_id DESC
), seats AS (
    SELECT sprint_name, person, max(capacity) AS capacity FROM tidy_plan WHERE person IS NOT NULL GROUP BY ALL
)
SELECT
    sprint_name,
    count(*) AS issues,
    coalesce(sum(points), 0) AS assigned_points,
    coalesce(sum(points) FILTER (done), 0) AS completed_points,
    any_value(planned) AS team_capacity,
    if(assigned_points > 0, completed_points / assigned_points * 100, 0) AS completion_rate,
    CASE
        WHEN assigned_points > team_capacity THEN 'OVERALLOCATED'
        WHEN assigned_points < team_capacity * 0.9 THEN 'UNDERALLOCATED'
        ELSE 'BALANCED'
    END AS team_allocation_status
FROM eligible_snapshots
JOIN newest USING (snapshot_id)
JOIN active_sprints USING (sprint_name)
JOIN (SELECT sprint_name, sum(capacity) AS planned FROM seats GROUP BY ALL) USING (sprint_name)
GROUP BY sprint_name
