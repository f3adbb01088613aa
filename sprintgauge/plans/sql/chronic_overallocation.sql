-- uses: seat_loads
WITH numbered AS (
    SELECT
        person, sprint_name,
        coalesce(assigned_points, 0) - capacity AS excess,
        row_number() OVER (PARTITION BY person ORDER BY start, sprint_name) AS place
    FROM seat_loads
    WHERE start IS NOT NULL
)
SELECT
    person,
    arg_min(sprint_name, place) AS first_sprint,
    arg_max(sprint_name, place) AS last_sprint,
    count(*) AS sprints,
    sum(excess) AS excess_points
FROM (SELECT *, place - row_number() OVER (PARTITION BY person ORDER BY place) AS run FROM numbered WHERE excess > 0)
GROUP BY person, run
HAVING sprints >= 3
