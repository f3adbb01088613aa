-- uses: current_issues, issue_dependencies, sprint_calendar
WITH RECURSIVE links AS (
    SELECT issue_key, blocker_key FROM issue_dependencies WHERE NOT issue_done AND blocker_state = 'open'
),
reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.issue_key, links.blocker_key FROM reached JOIN links ON links.issue_key = reached.blocker_key
),
dated AS (
    SELECT issue_key, sprint_name, project, if(active AND backlog = 'N', calendar.sprint_end_date, NULL) AS due_at
    FROM current_issues LEFT JOIN sprint_calendar calendar USING (sprint_name)
)
SELECT DISTINCT ON (own.issue_key)
    own.issue_key, own.sprint_name, own.due_at,
    gate.issue_key AS gate_key,
    gate.due_at AS gate_due_at,
    own.project IS DISTINCT FROM gate.project AS external,
    CASE
        WHEN own.due_at IS NULL THEN 'unscheduled'
        WHEN gate.due_at IS NULL THEN 'blocker_unscheduled'
        WHEN gate.due_at > own.due_at THEN 'late'
        ELSE 'fits'
    END AS verdict
FROM reached
JOIN dated own ON own.issue_key = reached.issue_key
JOIN dated gate ON gate.issue_key = reached.blocker_key AND gate.issue_key <> own.issue_key
ORDER BY gate.due_at DESC NULLS FIRST, gate.issue_key
