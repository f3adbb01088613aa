-- uses: sprint_mail_run, manager_mail_run, manager_sprint_mail_run
SELECT 'sprint' AS report_kind, sprint_name AS report_key, recipients, skip_reason, insights FROM sprint_mail_run
UNION ALL
SELECT 'manager', manager, recipients, skip_reason, insights FROM manager_mail_run
UNION ALL
SELECT 'manager_sprint', manager_name || '|' || sprint_name, recipients, skip_reason, insights
FROM manager_sprint_mail_run
