-- All columns but the page.
-- uses: manager_sprint_analysis, member_points_performance, manager_addresses, model_reply_insights
WITH cards AS (
    SELECT
        manager,
        list(string_split(assignee, '@')[1] ORDER BY completion_rate DESC, assignee, email NULLS FIRST) AS names
    FROM member_points_performance
    GROUP BY manager
)
SELECT
    DATE '2025-05-08' AS run_date,
    manager_name, sprint_name,
    if(address IS NULL, [], [address]) AS recipients,
    CASE WHEN address IS NULL THEN 'no_recipients' WHEN names IS NULL THEN 'no_members' END AS skip_reason,
    if(skip_reason IS NULL, 'Sprint Analysis Report for  ' || sprint_name || ' - ' || manager_name, NULL) AS subject,
    if(skip_reason IS NULL, regexp_extract(manager_name, '[^\t-\r\x{85}\p{Z}]+'), NULL) AS first_name,
    if(skip_reason IS NULL, names, NULL) AS card_names,
    if(skip_reason IS NULL, coalesce(insights, 'AI insights unavailable at this time.'), NULL) AS insights
FROM manager_sprint_analysis
LEFT JOIN cards ON cards.manager = manager_name
LEFT JOIN manager_addresses ON manager_addresses.manager = manager_name
LEFT JOIN model_reply_insights ON report_kind = 'manager_sprint' AND report_key = manager_name || '|' || sprint_name
