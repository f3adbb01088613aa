-- uses: sprint_issues
SELECT
    sprint_name,
    count(*) AS total_issues,
    count(*) FILTER (spill_over_count > 0) AS spilled_issues,
    spilled_issues / total_issues AS spilled_share,
    coalesce(sum(points) FILTER (spill_over_count > 0), 0) AS spilled_points
FROM sprint_issues
GROUP BY sprint_name
