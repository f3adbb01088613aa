WITH split AS (
    SELECT
        line_id, raw_line,
        list_transform(
            regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda cell: nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')
        ) AS cells
    FROM plan_sheet_lines
), verdicts AS (
    SELECT
        line_id,
        CASE
            WHEN coalesce(trim(raw_line, ', '), '') = '' THEN 'blank'
            WHEN NOT regexp_full_match(',' || raw_line, '(,("([^"]|"")*"|[^",][^,]*)?){7}') THEN 'bad_shape'
            WHEN cells[1] = 'Staff No' THEN 'header'
            WHEN cells[1] IS NULL OR cells[2] IS NULL THEN 'no_key'
            WHEN NOT regexp_full_match(trim(cells[4], ' '), '\d+(\.\d+)?') THEN 'bad_capacity'
            ELSE 'ok'
        END AS verdict,
        if(verdict = 'ok', cells, NULL) AS kept
    FROM split
)
SELECT
    line_id, verdict,
    kept[1] AS member_id,
    kept[2] AS current_sprint,
    kept[3] AS manager,
    kept[4]::DOUBLE AS total_capacity_story_points,
    kept[5] AS associate_director,
    kept[6] AS director,
    kept[7] AS senior_director
FROM verdicts
