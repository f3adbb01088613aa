-- uses: tidy_snapshots, sprint_calendar
WITH days AS (
    SELECT
        sprint_name,
        unnest(generate_series(
            sprint_start_date::DATE, least(sprint_end_date::DATE, DATE '2025-05-07'), INTERVAL 1 DAY
        ))::DATE AS day
    FROM sprint_calendar
    WHERE sprint_end_date IS NOT NULL
), states AS (
    SELECT DISTINCT ON (sprint_name, day, issue_key) sprint_name, day, issue_key, backlog, points, done
    FROM days JOIN tidy_snapshots USING (sprint_name)
    WHERE execution_timestamp::DATE <= day
    ORDER BY execution_timestamp DESC, snapshot_id DESC
)
SELECT
    sprint_name, day,
    count(issue_key) AS issues,
    coalesce(sum(points), 0) AS scope_points,
    count(*) FILTER (NOT done) AS open_issues,
    coalesce(sum(points) FILTER (NOT done), 0) AS remaining_points
FROM days LEFT JOIN (FROM states WHERE backlog = 'N') USING (sprint_name, day)
GROUP BY sprint_name, day
