-- uses: tidy_snapshots
WITH kept AS (
    SELECT DISTINCT ON (issue_key, sprint_name, execution_timestamp) * FROM tidy_snapshots ORDER BY snapshot_id DESC
), runs AS (
    SELECT
        issue_key, sprint_name, status, backlog, person, points, run,
        min(execution_timestamp) AS valid_from,
        count(*) AS snapshots
    FROM (
        SELECT *, row_number() OVER issue - row_number() OVER same_state AS run
        FROM kept
        WINDOW
            issue AS (PARTITION BY issue_key, sprint_name ORDER BY execution_timestamp),
            same_state AS (
                PARTITION BY issue_key, sprint_name, status, backlog, person, points ORDER BY execution_timestamp
            )
    )
    GROUP BY ALL
)
SELECT
    issue_key, sprint_name,
    row_number() OVER issue AS version,
    status, backlog, person, points, valid_from,
    lead(valid_from) OVER issue AS valid_to,
    snapshots
FROM runs
WINDOW issue AS (PARTITION BY issue_key, sprint_name ORDER BY valid_from)
