SELECT
    *,
    coalesce(sprint_end_date > TIMESTAMP '2025-05-08', false) AS active,
    strftime(sprint_start_date, '%B %d, %Y') AS start_label,
    strftime(sprint_end_date, '%B %d, %Y') AS end_label,
    if(
        sprint_start_date::DATE > DATE '2025-05-08', 0, (DATE '2025-05-08' - sprint_start_date::DATE) // 7 + 1
    ) AS sprint_week,
    date_sub('day', sprint_start_date, sprint_end_date) AS length_days
FROM (
    SELECT sprint_name, min(sprint_start_date) AS sprint_start_date, max(sprint_end_date) AS sprint_end_date
    FROM issue_snapshots
    WHERE sprint_name IS NOT NULL
    GROUP BY sprint_name
)
