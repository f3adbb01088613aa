-- Every person's load, worked out anew at every extraction of their sprint.
-- uses: eligible_snapshots
WITH moments AS (SELECT DISTINCT sprint_name, execution_timestamp AS changed_at FROM eligible_snapshots),
states AS (
    SELECT DISTINCT ON (sprint_name, changed_at, issue_key) sprint_name, changed_at, issue_key, person, points
    FROM moments JOIN eligible_snapshots USING (sprint_name)
    WHERE execution_timestamp <= changed_at
    ORDER BY execution_timestamp DESC, snapshot_id DESC
),
loads AS (
    SELECT
        person, sprint_name, changed_at, capacity,
        count(issue_key) AS issues,
        coalesce(sum(points), 0) AS assigned_points,
        coalesce(sum(points) > capacity * 1.3, false) AS overloaded
    FROM (SELECT DISTINCT person, sprint_name, capacity FROM eligible_snapshots)
    JOIN moments USING (sprint_name)
    LEFT JOIN states USING (person, sprint_name, changed_at)
    GROUP BY person, sprint_name, changed_at, capacity
)
SELECT
    person, sprint_name, changed_at, if(overloaded, 'raised', 'withdrawn') AS change, issues, assigned_points, capacity
FROM loads
QUALIFY overloaded <> lag(overloaded, 1, false) OVER (PARTITION BY person, sprint_name ORDER BY changed_at)
