-- uses: sprint_issues
SELECT
    sprint_name,
    count(*) FILTER (high AND done) AS high_done,
    count(*) FILTER (high AND NOT done) AS high_open,
    coalesce(sum(points) FILTER (high AND NOT done), 0) AS open_points,
    high_done / nullif(high_done + high_open, 0) AS done_share
FROM (SELECT *, priority IN ('Highest', 'Very High', 'High') AS high FROM sprint_issues)
GROUP BY sprint_name
