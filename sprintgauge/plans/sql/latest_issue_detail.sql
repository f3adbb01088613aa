SELECT DISTINCT ON (issue_key, sprint_name)
    * EXCLUDE (snapshot_id, loaded_at) REPLACE (
        array_to_string(list_filter(labels, lambda x: x IS NOT NULL), ', ') AS labels,
        array_to_string(list_filter(component_s, lambda x: x IS NOT NULL), ', ') AS component_s,
        array_to_string(list_filter(fix_version_s, lambda x: x IS NOT NULL), ', ') AS fix_version_s,
        array_to_string(list_filter(affects_version_s, lambda x: x IS NOT NULL), ', ') AS affects_version_s,
        array_to_string(list_filter(subtasks, lambda x: x IS NOT NULL), ', ') AS subtasks,
        array_to_string(list_filter(spill_over_sprints, lambda x: x IS NOT NULL), ', ') AS spill_over_sprints
    )
FROM issue_snapshots
WHERE backlog = 'N'
ORDER BY execution_timestamp DESC, snapshot_id DESC
