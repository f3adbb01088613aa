-- uses: sprint_issues
SELECT
    sprint_name,
    count(*) FILTER (issue_type = 'Bug') AS bugs_count,
    count(*) FILTER (issue_type = 'Story') AS stories_count,
    bugs_count / nullif(stories_count, 0) AS bugs_per_story
FROM sprint_issues
GROUP BY sprint_name
