-- uses: tidy_snapshots, tidy_plan
SELECT
    s.*,
    (SELECT max(capacity) FROM tidy_plan p WHERE p.person = s.person AND p.sprint_name = s.sprint_name) AS capacity
FROM tidy_snapshots s SEMI JOIN tidy_plan USING (person, sprint_name)
WHERE backlog = 'N'
