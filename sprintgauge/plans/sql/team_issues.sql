-- The newest snapshot of each issue and sprint on whose manager the tracker and the plan agree.
-- uses: tidy_snapshots, tidy_plan
SELECT DISTINCT ON (issue_key, sprint_name) s.*, capacity
FROM tidy_snapshots s JOIN tidy_plan USING (person, sprint_name, manager)
WHERE backlog = 'N'
ORDER BY execution_timestamp DESC, snapshot_id DESC, capacity DESC NULLS LAST
