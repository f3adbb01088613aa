-- uses: sprint_issues, active_sprints
SELECT
    sprint_name, last_extracted,
    date_sub('microsecond', last_extracted, TIMESTAMP '2025-05-08') / 3.6e9 AS hours_old,
    count(issue_key) AS issues,
    count(*) FILTER (execution_timestamp::DATE < last_extracted::DATE) AS stale_issues,
    coalesce(sum(points) FILTER (execution_timestamp::DATE < last_extracted::DATE), 0) AS stale_points
FROM (SELECT sprint_name, max(execution_timestamp) AS last_extracted FROM issue_snapshots GROUP BY ALL)
JOIN active_sprints USING (sprint_name)
LEFT JOIN sprint_issues USING (sprint_name)
GROUP BY sprint_name, last_extracted
