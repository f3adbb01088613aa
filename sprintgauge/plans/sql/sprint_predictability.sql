-- uses: tidy_snapshots, sprint_issues
WITH first_rows AS (
    SELECT DISTINCT ON (issue_key, sprint_name)
        issue_key, sprint_name, points,
        execution_timestamp < min(sprint_start_date) OVER (PARTITION BY sprint_name) + INTERVAL 144 HOUR AS promised,
        max(sprint_end_date) OVER (PARTITION BY sprint_name) <= TIMESTAMP '2025-05-08' AS finished
    FROM tidy_snapshots
    WHERE backlog = 'N'
    ORDER BY execution_timestamp, snapshot_id
)
SELECT
    sprint_name,
    count(*) FILTER (promised) AS committed_issues,
    coalesce(sum(f.points) FILTER (promised), 0) AS committed_points,
    coalesce(sum(f.points) FILTER (promised AND done), 0) AS delivered_points,
    count(*) FILTER (NOT promised AND done) AS extra_done_issues,
    if(committed_points > 0, delivered_points / committed_points * 100, NULL) AS predictability
FROM first_rows f JOIN sprint_issues USING (issue_key, sprint_name)
WHERE finished AND promised IS NOT NULL
GROUP BY sprint_name
