-- Every plan row, with its person.
SELECT
    regexp_replace(upper(member_id), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS person,
    current_sprint AS sprint_name,
    total_capacity_story_points AS capacity,
    member_id, manager, associate_director, director, senior_director
FROM capacity_plan
