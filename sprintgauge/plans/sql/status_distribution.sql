-- uses: sprint_issues
SELECT sprint_name, status, count(*) AS issues, count(*) / sum(count(*)) OVER (PARTITION BY sprint_name) AS share
FROM sprint_issues
GROUP BY sprint_name, status
