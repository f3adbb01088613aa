-- uses: planned_issue_rows, active_sprints, tidy_plan
WITH seats AS (
    SELECT DISTINCT ON (person, sprint_name) *
    FROM tidy_plan SEMI JOIN active_sprints USING (sprint_name)
    WHERE person IS NOT NULL
    ORDER BY capacity DESC NULLS LAST, senior_director, director, associate_director, manager
), loads AS (
    SELECT person, sprint_name, sum(points) AS assigned, sum(points) FILTER (done) AS completed
    FROM planned_issue_rows
    GROUP BY ALL
)
SELECT
    level::INTEGER AS level,
    if(level >= 1, senior_director, NULL) AS senior_director,
    if(level >= 2, director, NULL) AS director,
    if(level >= 3, associate_director, NULL) AS associate_director,
    if(level >= 4, manager, NULL) AS manager,
    count(DISTINCT person) AS people,
    coalesce(sum(capacity), 0) AS capacity,
    coalesce(sum(assigned), 0) AS assigned_points,
    coalesce(sum(completed), 0) AS completed_points,
    if(sum(capacity) > 0, assigned_points / sum(capacity) * 100, NULL) AS utilization
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS level FROM seats LEFT JOIN loads USING (person, sprint_name))
GROUP BY 1, 2, 3, 4, 5
