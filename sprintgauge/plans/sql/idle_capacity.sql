-- uses: planned_issue_rows, active_sprints, tidy_plan
SELECT
    person, sprint_name,
    max(capacity) AS capacity,
    min(manager) AS manager,
    (SELECT count(*) FROM planned_issue_rows r WHERE r.person = p.person) AS issues_elsewhere
FROM tidy_plan p SEMI JOIN active_sprints USING (sprint_name) ANTI JOIN planned_issue_rows USING (person, sprint_name)
WHERE person <> ''
GROUP BY person, sprint_name
HAVING max(capacity) > 0
