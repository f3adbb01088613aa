SELECT sprint_name
FROM issue_snapshots
WHERE sprint_name IS NOT NULL
GROUP BY sprint_name
HAVING max(sprint_end_date) > TIMESTAMP '2025-05-08'
