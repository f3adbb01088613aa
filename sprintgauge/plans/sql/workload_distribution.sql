-- uses: sprint_issues
WITH people AS (
    SELECT sprint_name, assignee, count(*) AS issues, coalesce(sum(points), 0) AS points
    FROM sprint_issues
    WHERE assignee <> ''
    GROUP BY sprint_name, assignee
)
SELECT
    sprint_name,
    row_number() OVER (PARTITION BY sprint_name ORDER BY points DESC, assignee) AS position,
    assignee, issues, points,
    if(whole > 0, points / whole, NULL) AS share
FROM people JOIN (SELECT sprint_name, sum(points) AS whole FROM sprint_issues GROUP BY ALL) USING (sprint_name)
QUALIFY position <= 3
