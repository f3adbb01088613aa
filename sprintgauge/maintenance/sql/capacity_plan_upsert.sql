-- uses: plan_sheet_load, tidy_plan
WITH winners AS (
    SELECT DISTINCT ON (person, sprint_name)
        *,
        regexp_replace(upper(member_id), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS person,
        current_sprint AS sprint_name
    FROM plan_sheet_load JOIN plan_sheet_lines USING (line_id)
    WHERE verdict = 'ok'
    ORDER BY uploaded_at DESC, line_id DESC
), counted AS (
    SELECT *, (SELECT count(*) FROM tidy_plan p WHERE p.person = w.person AND p.sprint_name = w.sprint_name) AS replaced
    FROM winners w
)
SELECT
    member_id, current_sprint, manager, total_capacity_story_points, associate_director, director, senior_director,
    if(replaced > 0, 'updated', 'inserted') AS change,
    replaced AS replaced_rows
FROM counted
UNION ALL
SELECT member_id, sprint_name, manager, capacity, associate_director, director, senior_director, 'kept', 0
FROM tidy_plan ANTI JOIN winners USING (person, sprint_name)
