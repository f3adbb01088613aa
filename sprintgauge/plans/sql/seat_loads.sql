-- The work of each person in every sprint, active or not.
-- uses: eligible_snapshots
SELECT
    person, sprint_name,
    count(*) AS issues,
    sum(points) AS assigned_points,
    max(capacity) AS capacity,
    min(sprint_start_date) AS start
FROM (
    SELECT DISTINCT ON (issue_key, sprint_name) *
    FROM eligible_snapshots
    ORDER BY execution_timestamp DESC, snapshot_id DESC
)
GROUP BY person, sprint_name
