-- uses: member_sprint_metrics
SELECT
    sprint_name, assignee, email, manager,
    string_split(assignee, '@')[1] AS display_name,
    individual_capacity, assigned_points,
    round(assigned_points / nullif(individual_capacity, 0) * 100, 1) AS load_percent
FROM member_sprint_metrics
WHERE assigned_points > individual_capacity * 1.3
