-- uses: status_spell_starts
SELECT
    issue_key, execution_timestamp AS changed_at, previous_status AS from_status, status AS to_status,
    CASE if(to_status IN ('Done', 'APPROVE DEFINITION OF DONE'), 1, 0)
            - if(from_status IN ('Done', 'APPROVE DEFINITION OF DONE'), 1, 0)
        WHEN 1 THEN 'completed'
        WHEN -1 THEN 'reopened'
        ELSE if(to_status = 'Hold', 'held', 'moved')
    END AS kind
FROM status_spell_starts
WHERE NOT is_first
