-- uses: manager_sprint_analysis
SELECT
    manager_name AS manager,
    count(DISTINCT sprint_name) AS active_sprints,
    count(DISTINCT nullif(manager_email, '')) AS addresses,
    CASE
        WHEN count(manager) = 0 THEN 'not_listed'
        WHEN addresses = 0 THEN 'no_address'
        ELSE 'several_addresses'
    END AS problem
FROM manager_sprint_analysis LEFT JOIN contacts ON contacts.manager = manager_name
GROUP BY manager_name
HAVING addresses <> 1
