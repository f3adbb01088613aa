-- uses: current_issues
WITH RECURSIVE nodes AS (
    SELECT
        issue_key, points, done,
        if(epic_link IN (SELECT issue_key FROM current_issues), epic_link, lister) AS parent_key
    FROM current_issues
    LEFT JOIN (
        SELECT child, min(issue_key) AS lister
        FROM (SELECT issue_key, unnest(subtasks) AS child FROM current_issues)
        GROUP BY child
    ) ON child = issue_key
), rooted AS (
    SELECT issue_key, points, done, [issue_key] AS path FROM nodes WHERE parent_key IS NULL
    UNION ALL
    SELECT n.issue_key, n.points, n.done, list_append(path, n.issue_key)
    FROM nodes n JOIN rooted r ON n.parent_key = r.issue_key
), subtrees AS (
    SELECT
        ancestor AS issue_key,
        count(*) AS subtree_issues,
        coalesce(sum(points), 0) AS subtree_points,
        coalesce(sum(points) FILTER (done), 0) AS subtree_done_points
    FROM (SELECT unnest(path) AS ancestor, points, done FROM rooted)
    GROUP BY ancestor
)
SELECT
    issue_key, parent_key, path[1] AS root_key, len(path) - 1 AS depth,
    subtree_issues, subtree_points, subtree_done_points
FROM nodes LEFT JOIN rooted USING (issue_key) LEFT JOIN subtrees USING (issue_key)
