-- Each snapshot once, with its person, points and done flag.
SELECT DISTINCT ON (snapshot_id)
    *,
    regexp_replace(upper(member_id), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS person,
    CASE
        WHEN regexp_full_match(story_points, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(TRY_CAST(story_points AS DOUBLE))
        THEN TRY_CAST(story_points AS DOUBLE)
    END AS points,
    coalesce(status IN ('Done', 'APPROVE DEFINITION OF DONE'), false) AS done
FROM issue_snapshots
