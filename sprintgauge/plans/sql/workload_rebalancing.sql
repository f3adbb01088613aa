-- Plays the handovers one by one.
-- uses: planned_issue_rows, active_sprints, tidy_plan
WITH RECURSIVE people AS (
    SELECT sprint_name, person, round(coalesce(any_value(assigned), 0) - max(capacity), 9) AS excess
    FROM tidy_plan
    JOIN active_sprints USING (sprint_name)
    LEFT JOIN (SELECT person, sprint_name, sum(points) AS assigned FROM planned_issue_rows GROUP BY ALL)
        USING (person, sprint_name)
    WHERE person <> ''
    GROUP BY sprint_name, person
), queues AS (
    SELECT
        sprint_name,
        list({'person': person, 'amount': excess} ORDER BY excess DESC, person) FILTER (excess > 0) AS givers,
        list({'person': person, 'amount': -excess} ORDER BY excess, person) FILTER (excess < 0) AS takers
    FROM people
    GROUP BY sprint_name
), steps AS (
    SELECT sprint_name, 1 AS g, 1 AS t, givers[1].amount AS to_give, takers[1].amount AS to_take FROM queues
    UNION ALL
    SELECT
        sprint_name,
        g + (to_give <= to_take)::INTEGER,
        t + (to_take <= to_give)::INTEGER,
        if(to_give <= to_take, givers[g + 1].amount, round(to_give - to_take, 9)),
        if(to_take <= to_give, takers[t + 1].amount, round(to_take - to_give, 9))
    FROM steps JOIN queues USING (sprint_name)
    WHERE to_give IS NOT NULL AND to_take IS NOT NULL
)
SELECT sprint_name, givers[g].person AS from_person, takers[t].person AS to_person, least(to_give, to_take) AS points
FROM steps JOIN queues USING (sprint_name)
WHERE to_give IS NOT NULL AND to_take IS NOT NULL
