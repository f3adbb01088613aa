-- All columns but the page.
-- uses: sprint_metrics, member_sprint_metrics, rule_matches, model_reply_insights
SELECT
    DATE '2025-05-08' AS run_date,
    sprint_name, team_capacity, assigned_points,
    coalesce(routed, []) AS recipients,
    if(len(routed) > 0, NULL, 'no_recipients') AS skip_reason,
    if(skip_reason IS NULL, 'Sprint Analysis Report for ' || sprint_name, NULL) AS subject,
    if(
        skip_reason IS NULL,
        concat(strftime(sprint_start_date, '%B %d, %Y'), ' - ', strftime(sprint_end_date, '%B %d, %Y')),
        NULL
    ) AS period,
    if(skip_reason IS NULL, cards, NULL) AS card_count,
    if(skip_reason IS NULL, coalesce(insights, 'AI insights unavailable at this time.'), NULL) AS insights
FROM sprint_metrics
JOIN (SELECT sprint_name, count(*) AS cards FROM member_sprint_metrics GROUP BY ALL) USING (sprint_name)
LEFT JOIN (SELECT sprint_name, recipients AS routed FROM rule_matches WHERE wins) USING (sprint_name)
LEFT JOIN model_reply_insights ON report_kind = 'sprint' AND report_key = sprint_name
