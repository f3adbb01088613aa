WITH documents AS (
    SELECT
        line_id,
        if(json_valid(raw_line), raw_line, 'null') AS document,
        line_id > min(line_id) OVER (PARTITION BY raw_line) AS repeated,
        document ->> 'story_points' AS estimate,
        TRY_CAST(regexp_extract(
            document ->> 'execution_timestamp', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)$'
        ) AS TIMESTAMPTZ) AS extracted
    FROM snapshot_feed
), verdicts AS (
    SELECT
        line_id,
        CASE
            WHEN json_type(document) <> 'OBJECT' THEN 'malformed'
            WHEN coalesce(document ->> 'key', '') = '' THEN 'no_key'
            WHEN extracted IS NULL THEN 'bad_time'
            WHEN NOT list_has_all(['ARRAY', 'NULL'], json_type(document, [
                '$.labels', '$.component_s', '$.fix_version_s', '$.affects_version_s', '$.subtasks',
                '$.spill_over_sprints'
            ])) THEN 'bad_list'
            WHEN repeated THEN 'repeat'
            ELSE 'ok'
        END AS verdict
    FROM documents
)
SELECT *
FROM verdicts
LEFT JOIN (
    SELECT
        line_id,
        document ->> 'key' AS issue_key,
        document ->> 'sprint_name' AS sprint_name,
        make_timestamp(epoch_us(extracted)) AS execution_timestamp,
        document ->> 'staff_no' AS member_id,
        document ->> 'status' AS status,
        CASE
            WHEN regexp_full_match(estimate, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(TRY_CAST(estimate AS DOUBLE))
            THEN TRY_CAST(estimate AS DOUBLE)
        END AS points,
        document ->> 'summary' AS summary,
        TRY_CAST(document -> 'labels' AS VARCHAR[]) AS labels
    FROM documents JOIN verdicts USING (line_id)
    WHERE verdict = 'ok'
) USING (line_id)
