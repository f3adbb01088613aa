-- uses: sprint_issues, active_sprints, tidy_plan
SELECT
    sprint_name,
    CASE
        WHEN member_id IS NULL THEN 'unassigned'
        WHEN sprint_name IN (SELECT sprint_name FROM tidy_plan) THEN 'person_not_planned'
        ELSE 'sprint_not_planned'
    END AS reason,
    count(*) AS issues,
    coalesce(sum(points), 0) AS points,
    count(DISTINCT person) AS people
FROM sprint_issues SEMI JOIN active_sprints USING (sprint_name) ANTI JOIN tidy_plan USING (person, sprint_name)
GROUP BY 1, 2
