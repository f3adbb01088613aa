-- uses: sprint_issues
WITH touched AS (
    SELECT sprint_name, component, count(DISTINCT issue_key) AS issues
    FROM (SELECT sprint_name, issue_key, unnest(component_s) AS component FROM sprint_issues)
    WHERE component <> ''
    GROUP BY ALL
)
SELECT DISTINCT ON (sprint_name) sprint_name, component, coalesce(issues, 0) AS issues
FROM (SELECT DISTINCT sprint_name FROM sprint_issues) LEFT JOIN touched USING (sprint_name)
ORDER BY issues DESC, component
