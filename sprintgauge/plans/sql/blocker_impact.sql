-- A breadth-first search from every blocker, which carries the list of issues seen so far.
-- uses: issue_dependencies, current_issues
WITH RECURSIVE links AS (
    SELECT issue_key, blocker_key FROM issue_dependencies WHERE NOT issue_done AND blocker_state = 'open'
), searches AS (
    SELECT blocker_key AS origin, 1::BIGINT AS distance, list(issue_key) AS fringe, list(issue_key) AS seen
    FROM links
    GROUP BY blocker_key
    UNION ALL
    SELECT origin, distance + 1, list(DISTINCT issue_key), list_concat(seen, list(DISTINCT issue_key))
    FROM (SELECT origin, distance, seen, unnest(fringe) AS blocker_key FROM searches) JOIN links USING (blocker_key)
    WHERE NOT list_contains(seen, issue_key)
    GROUP BY origin, distance, seen
)
SELECT
    origin AS blocker_key,
    count(*) FILTER (distance = 1) AS direct_issues,
    count(*) FILTER (issue_key <> origin) AS waiting_issues,
    coalesce(sum(points) FILTER (issue_key <> origin), 0) AS waiting_points,
    max(distance) FILTER (issue_key <> origin) AS max_distance,
    bool_or(issue_key = origin) AS in_cycle
FROM (SELECT origin, distance, unnest(fringe) AS issue_key FROM searches) JOIN current_issues USING (issue_key)
GROUP BY origin
