-- uses: sprint_metrics, manager_metrics, member_sprint_metrics
WITH reports AS (
    SELECT 'sprint' AS report_kind, sprint_name AS report_key, * EXCLUDE (sprint_name) FROM sprint_metrics
    UNION ALL BY NAME
    SELECT 'manager' AS report_kind, manager AS report_key, * EXCLUDE (manager) FROM manager_metrics
), cards AS (
    SELECT
        unnest(['sprint', 'manager']) AS report_kind,
        unnest([sprint_name, manager]) AS report_key,
        row_number() OVER (ORDER BY sprint_name, assignee NULLS FIRST, email NULLS FIRST, manager NULLS FIRST) AS place,
        struct_pack(
            assignee_name := assignee,
            email := email,
            individual_capacity := individual_capacity,
            assigned_points := assigned_points,
            completion_rate := completion_rate,
            band := if(completion_rate < 70, 'danger', if(completion_rate < 90, 'warning', 'success'))
        ) AS card
    FROM member_sprint_metrics
)
SELECT
    report_kind, report_key, team_capacity, assigned_points, completed_issues_count, team_completion_rate,
    coalesce(list(card ORDER BY place) FILTER (place IS NOT NULL), []) AS team_members
FROM reports LEFT JOIN cards USING (report_kind, report_key)
GROUP BY ALL
