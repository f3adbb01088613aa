-- Sprint metrics over what was loaded before each Thursday, and before the eve of the last one.
-- uses: eligible_snapshots, tidy_plan
WITH runs AS (
    SELECT as_of, as_of AS loaded_before
    FROM generate_series(TIMESTAMP '2025-01-09', TIMESTAMP '2025-05-08', INTERVAL 7 DAY) thursdays(as_of)
    UNION ALL
    SELECT TIMESTAMP '2025-05-08', TIMESTAMP '2025-05-07'
), active AS (
    SELECT DISTINCT as_of, loaded_before, sprint_name
    FROM runs JOIN issue_snapshots ON loaded_at < loaded_before AND sprint_end_date > as_of
), newest AS (
    SELECT DISTINCT ON (loaded_before, issue_key, sprint_name)
        as_of, loaded_before, sprint_name, points, done, created >= sprint_start_date + INTERVAL 144 HOUR AS late
    FROM eligible_snapshots JOIN active USING (sprint_name)
    WHERE loaded_at < loaded_before
    ORDER BY execution_timestamp DESC, snapshot_id DESC
)
SELECT
    as_of, loaded_before, sprint_name, team_capacity,
    sum(points) AS assigned_points,
    count(*) AS total_issues_count,
    count(*) FILTER (done) AS completed_issues_count,
    count(*) FILTER (late) AS scope_creep,
    if(assigned_points > 0, round(completed_issues_count / assigned_points * 100, 2), 0) AS team_completion_rate,
    CASE
        WHEN assigned_points > team_capacity THEN 'OVERALLOCATED'
        WHEN assigned_points < team_capacity * 0.9 THEN 'UNDERALLOCATED'
        ELSE 'BALANCED'
    END AS team_allocation_status
FROM newest JOIN (SELECT sprint_name, sum(capacity) AS team_capacity FROM tidy_plan GROUP BY ALL) USING (sprint_name)
GROUP BY as_of, loaded_before, sprint_name, team_capacity
