-- uses: tidy_plan
SELECT
    person, sprint_name AS current_sprint,
    count(*) AS plan_rows,
    list_sort(list_distinct(list(manager))) AS managers,
    max(capacity) AS member_capacity,
    sum(capacity) AS summed_capacity,
    summed_capacity - member_capacity AS overcount
FROM tidy_plan
WHERE person IS NOT NULL AND sprint_name IS NOT NULL
GROUP BY person, sprint_name
HAVING plan_rows >= 2
