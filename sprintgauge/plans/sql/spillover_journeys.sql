-- uses: tidy_snapshots
WITH scheduled AS (
    FROM tidy_snapshots WHERE backlog = 'N' AND sprint_name IS NOT NULL
), paths AS (
    SELECT issue_key, list(sprint_name ORDER BY entered, sprint_name) AS sprints
    FROM (SELECT issue_key, sprint_name, min(execution_timestamp) AS entered FROM scheduled GROUP BY ALL)
    GROUP BY issue_key
)
SELECT
    issue_key, sprints,
    len(sprints) - 1 AS observed_spills,
    last(spill_over_count ORDER BY execution_timestamp, snapshot_id) AS stated_spills,
    first(points ORDER BY execution_timestamp, snapshot_id) AS first_points,
    last(points ORDER BY execution_timestamp, snapshot_id) AS last_points,
    last(done ORDER BY execution_timestamp, snapshot_id) AS done
FROM scheduled JOIN paths USING (issue_key)
WHERE len(sprints) >= 2
GROUP BY issue_key, sprints
