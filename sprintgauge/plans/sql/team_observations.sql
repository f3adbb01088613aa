-- uses: manager_sprint_analysis
SELECT
    manager_name, sprint_name, 'overallocated' AS alert, assigned_points, team_capacity,
    assigned_points - team_capacity AS gap_points,
    'Take work out of the sprint, or give the team more time.' AS advice
FROM manager_sprint_analysis
WHERE assigned_points > team_capacity
UNION ALL
SELECT
    manager_name, sprint_name, 'unused_capacity', assigned_points, team_capacity,
    team_capacity - assigned_points,
    'Give the team more work, or review its planned capacity.'
FROM manager_sprint_analysis
WHERE assigned_points < team_capacity * 0.7
