SELECT sprint_name, rule_order, recipients, rule_order = min(rule_order) OVER (PARTITION BY sprint_name) AS wins
FROM (SELECT DISTINCT sprint_name FROM issue_snapshots)
JOIN routing_rules ON regexp_matches(sprint_name, '^(?:' || pattern || ')')
