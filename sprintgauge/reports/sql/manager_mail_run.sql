-- All columns but the page.
-- uses: manager_metrics, member_sprint_metrics, manager_addresses, model_reply_insights
SELECT
    DATE '2025-05-08' AS run_date,
    manager, team_capacity, assigned_points,
    [coalesce(address, 'reports@example.com')] AS recipients,
    if(cards IS NULL, 'no_members', NULL) AS skip_reason,
    if(skip_reason IS NULL, 'Manager-wise Sprint Analysis Report for ' || manager, NULL) AS subject,
    cards AS card_count,
    if(skip_reason IS NULL, coalesce(insights, 'AI insights unavailable at this time.'), NULL) AS insights
FROM manager_metrics
LEFT JOIN (SELECT manager, count(*) AS cards FROM member_sprint_metrics GROUP BY ALL) USING (manager)
LEFT JOIN manager_addresses USING (manager)
LEFT JOIN model_reply_insights ON report_kind = 'manager' AND report_key = manager
