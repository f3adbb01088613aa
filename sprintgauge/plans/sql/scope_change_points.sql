-- uses: sprint_issues
SELECT
    sprint_name,
    count(*) FILTER (late) AS added_issues,
    coalesce(sum(points) FILTER (late), 0) AS added_points,
    coalesce(sum(points), 0) AS total_points,
    if(total_points > 0, added_points / total_points, NULL) AS added_share
FROM (SELECT *, created >= sprint_start_date + INTERVAL 144 HOUR AS late FROM sprint_issues)
GROUP BY sprint_name
