-- uses: rule_matches
SELECT
    rule_order,
    count(sprint_name) AS matched_sprints,
    count(*) FILTER (wins) AS won_sprints,
    CASE
        WHEN matched_sprints = 0 THEN 'unused'
        WHEN won_sprints = 0 THEN 'shadowed'
        WHEN coalesce(len(r.recipients), 0) = 0 THEN 'silent'
        ELSE 'live'
    END AS verdict
FROM routing_rules r LEFT JOIN rule_matches USING (rule_order)
GROUP BY rule_order, r.recipients
