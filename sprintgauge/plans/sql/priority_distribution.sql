-- uses: sprint_issues
SELECT
    sprint_name, priority,
    CASE
        WHEN priority IN ('Highest', 'Very High', 'High') THEN 'high'
        WHEN priority = 'Medium' THEN 'medium'
        WHEN priority IN ('Lowest', 'Low') THEN 'low'
    END AS bucket,
    count(*) AS issues
FROM sprint_issues
GROUP BY sprint_name, priority
