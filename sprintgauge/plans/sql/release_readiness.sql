-- uses: current_issues
WITH mentions AS (
    SELECT issue_key, unnest(fix_version_s) AS version, true AS fixes FROM current_issues
    UNION
    SELECT issue_key, unnest(affects_version_s), false FROM current_issues
)
SELECT
    project, version,
    count(*) FILTER (fixes) AS planned_issues,
    count(*) FILTER (fixes AND done) AS done_issues,
    count(*) FILTER (fixes AND status = 'Hold') AS held_issues,
    coalesce(sum(points) FILTER (fixes AND NOT done), 0) AS open_points,
    count(*) FILTER (NOT fixes AND NOT done AND issue_type = 'Bug') AS open_bugs
FROM mentions JOIN current_issues USING (issue_key)
WHERE version <> ''
GROUP BY project, version
