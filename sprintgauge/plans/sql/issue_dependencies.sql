-- uses: current_issues
SELECT DISTINCT
    waiting.issue_key, blocker_key,
    waiting.done AS issue_done,
    CASE blocker.done WHEN true THEN 'done' WHEN false THEN 'open' ELSE 'unknown' END AS blocker_state,
    if(blocker.issue_key IS NULL, NULL, waiting.project IS DISTINCT FROM blocker.project) AS external
FROM (
    SELECT
        issue_key, project, done,
        unnest(regexp_extract_all(most_recent_comment, '(?i:blocked by|depends on|waiting on) ([A-Z]+-\d+)', 1))
            AS blocker_key
    FROM current_issues
) waiting
LEFT JOIN current_issues blocker ON blocker.issue_key = blocker_key
WHERE blocker_key <> waiting.issue_key
