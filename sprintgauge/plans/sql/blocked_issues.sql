-- uses: sprint_issues
SELECT
    sprint_name,
    count(*) AS blocked_count,
    coalesce(sum(points), 0) AS blocked_points,
    list(issue_key ORDER BY issue_key) AS issue_keys
FROM sprint_issues
WHERE status = 'Hold'
GROUP BY sprint_name
