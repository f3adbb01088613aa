-- uses: tidy_snapshots, tidy_plan, active_sprints
SELECT
    manager, assignee, email,
    max(capacity) AS capacity,
    sum(points) AS story_points,
    sum(if(done, points, 0)) AS completed_story_points,
    if(story_points > 0, round(completed_story_points / story_points * 100, 2), 0) AS completion_rate
FROM (
    SELECT DISTINCT p.manager, assignee, email, points, capacity, status, done
    FROM tidy_snapshots JOIN tidy_plan p USING (person, sprint_name) JOIN active_sprints USING (sprint_name)
    WHERE backlog = 'N' AND assignee <> '' AND p.manager IS NOT NULL
)
GROUP BY manager, assignee, email
