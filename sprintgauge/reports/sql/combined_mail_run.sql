-- uses: mail_reports
SELECT
    report_kind,
    count(report_key) AS reports_found,
    count(*) FILTER (skip_reason = 'no_recipients') AS no_recipients,
    count(*) FILTER (skip_reason = 'no_members') AS no_members,
    count(insights) AS messages,
    count(*) FILTER (insights = 'AI insights unavailable at this time.') AS fallback_insights,
    coalesce(len(list_distinct(flatten(list(recipients) FILTER (insights IS NOT NULL)))), 0) AS addresses,
    reports_found > 0 AS succeeded
FROM (VALUES ('sprint'), ('manager')) kinds(report_kind) LEFT JOIN mail_reports USING (report_kind)
GROUP BY report_kind
