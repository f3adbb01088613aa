-- uses: tidy_snapshots
SELECT
    assignee,
    list(issue_key ORDER BY issue_key) AS issue_keys,
    coalesce(sum(points), 0) AS total_story_points,
    max(total_capacity_story_points) AS total_capacity_story_points,
    coalesce(sum(spill_over_count), 0)::BIGINT AS spill_over_count,
    count(*) AS total_issues
FROM (
    SELECT DISTINCT ON (issue_key, sprint_name) *
    FROM tidy_snapshots
    WHERE backlog = 'N'
    ORDER BY execution_timestamp DESC, snapshot_id DESC
)
WHERE assignee IS NOT NULL
GROUP BY assignee
