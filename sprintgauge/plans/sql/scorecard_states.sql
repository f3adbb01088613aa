-- uses: tidy_snapshots, tidy_plan
SELECT DISTINCT
    sprint_name, sprint_start_date, sprint_end_date, assignee, s.member_id, email, issue_key, points, status, done,
    priority, issue_type, created, p.manager, p.associate_director, p.director, p.senior_director, capacity
FROM tidy_snapshots s JOIN tidy_plan p USING (person, sprint_name)
WHERE backlog = 'N' AND sprint_name IN (SELECT sprint_name FROM review_sprints)
