-- uses: sprint_metrics
SELECT
    sprint_name,
    CASE
        WHEN assigned_points > team_capacity THEN 'overallocated'
        WHEN assigned_points < team_capacity * 0.8 THEN 'underutilized'
        ELSE 'balanced'
    END AS kind,
    if(kind = 'balanced', 0, abs(assigned_points - team_capacity)) AS points,
    if(team_capacity_utilization > 100, 100, team_capacity_utilization) AS bar_width,
    if(team_capacity > 0, printf('%.1f%%', round(assigned_points / team_capacity * 100, 1)), NULL) AS utilization_label,
    'The team is ' || kind || if(kind = 'balanced', '', printf(' by %.2f points', round(points, 2))) || '.' AS sentence
FROM sprint_metrics
