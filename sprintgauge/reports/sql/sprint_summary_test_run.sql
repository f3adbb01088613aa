-- All columns but the page.
-- uses: sprint_metrics, member_sprint_metrics
SELECT
    sprint_name, team_completion_rate, team_capacity_utilization,
    'qa1@example.com,qa2@example.com' AS to_header,
    'Comprehensive Sprint Performance Summary - ' || sprint_name AS subject,
    (SELECT count(*) FROM member_sprint_metrics m WHERE m.sprint_name = s.sprint_name) AS card_count,
    '<b>LLM insights are not enabled for this test run.</b>' AS insights
FROM sprint_metrics s
