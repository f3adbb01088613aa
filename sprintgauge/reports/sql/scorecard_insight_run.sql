-- All columns but the JSON records and the prompt that holds them.
-- uses: team_scorecard, model_reply_insights
SELECT sprint_name, count(*) AS record_count, list(manager_name ORDER BY manager_name NULLS FIRST) AS managers, answer
FROM team_scorecard LEFT JOIN model_reply_insights ON report_kind = 'scorecard' AND report_key = sprint_name
GROUP BY sprint_name, answer
