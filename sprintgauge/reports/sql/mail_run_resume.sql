-- uses: mail_reports
SELECT
    report_kind, report_key,
    count(DISTINCT attempt_id) AS attempts,
    min(attempted_at) FILTER (outcome = 'sent') AS sent_at,
    CASE WHEN attempts = 0 THEN 'first_send' WHEN sent_at IS NULL THEN 'retry' ELSE 'already_sent' END AS action
FROM mail_reports LEFT JOIN (FROM send_log WHERE run_date = DATE '2025-05-08') USING (report_kind, report_key)
WHERE skip_reason IS NULL
GROUP BY report_kind, report_key
