-- uses: tidy_snapshots
SELECT
    project,
    sum(copies)::BIGINT AS total_rows,
    total_rows - count(*) AS repeated_rows,
    count(*) FILTER (same_time > 1) AS tied,
    count(story_points) - count(points) AS bad_points,
    count(*) FILTER (backlog IS NULL OR backlog NOT IN ('N', 'Y')) AS odd_backlog,
    count(sprint_name) - count(sprint_name) FILTER (sprint_end_date > sprint_start_date) AS bad_dates,
    count(*) FILTER (member_id <> person) AS untidy_ids,
    count(*) - count(*) FILTER (
        done OR status IN ('Open', 'Ready For Sprint', 'Development', 'Hold', 'Approved', 'Unresolved')
    ) AS unknown_status,
    count(*) FILTER (loaded_at > execution_timestamp + INTERVAL 24 HOUR) AS late
FROM (
    SELECT *, count(*) OVER (PARTITION BY issue_key, sprint_name, execution_timestamp) AS same_time FROM tidy_snapshots
)
JOIN (SELECT snapshot_id, count(*) AS copies FROM issue_snapshots GROUP BY ALL) USING (snapshot_id)
GROUP BY project
