-- uses: sprint_issues
SELECT
    sprint_name,
    list_sort(list_distinct(flatten(list(kept)))) AS labels,
    count(*) FILTER (len(kept) > 0) AS labelled_issues
FROM (SELECT sprint_name, list_filter(coalesce(labels, []), lambda x: x <> '') AS kept FROM sprint_issues)
GROUP BY sprint_name
