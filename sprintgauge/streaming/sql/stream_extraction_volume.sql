-- uses: tidy_snapshots
SELECT
    project, execution_timestamp::DATE AS day,
    count(*) AS snapshots,
    count(*) FILTER (backlog = 'N') AS sprint_snapshots,
    count(*) FILTER (loaded_at > execution_timestamp + INTERVAL 24 HOUR) AS late_snapshots,
    max(loaded_at) AS last_loaded_at
FROM tidy_snapshots
GROUP BY ALL
