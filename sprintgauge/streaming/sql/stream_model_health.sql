SELECT
    report_kind, window_start,
    count(*) AS calls,
    count(*) FILTER (status IS NULL OR status NOT IN (200, 201)) AS failures,
    count(*) FILTER (status = 429) AS throttled,
    failures / calls AS failure_share
FROM (
    SELECT DISTINCT
        reply_id, report_kind, status,
        time_bucket(INTERVAL 10 MINUTE, received_at) - to_minutes(unnest([0, 10, 20])) AS window_start
    FROM model_replies
)
GROUP BY report_kind, window_start
