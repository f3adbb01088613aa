WITH newest AS (
    SELECT DISTINCT ON (report_kind, report_key) *, if(json_valid(body), body, 'null') AS document
    FROM model_replies
    WHERE report_key IS NOT NULL
    ORDER BY received_at DESC, reply_id DESC
)
SELECT
    report_kind, report_key, reply_id,
    coalesce(status IN (200, 201), false)
        AND json_type(document) = 'OBJECT'
        AND coalesce(json_type(document, '$.response'), 'OBJECT') = 'OBJECT' AS usable,
    CASE
        WHEN NOT usable THEN NULL
        WHEN json_type(document, '$.response.answer') = 'VARCHAR' THEN document ->> '$.response.answer'
        ELSE ''
    END AS answer,
    CASE
        WHEN NOT usable THEN 'AI insights unavailable at this time.'
        WHEN NOT regexp_matches(answer, '(?s)<html_output>.*</html_output>') THEN answer
        ELSE regexp_extract(answer, '(?s)<html_output>[\t-\r\x{85}\p{Z}]*(.*?)[\t-\r\x{85}\p{Z}]*</html_output>', 1)
    END AS insights
FROM newest
