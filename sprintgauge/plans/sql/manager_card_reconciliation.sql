-- uses: manager_metrics, member_sprint_metrics
SELECT
    manager,
    coalesce(assigned_points, 0) AS header_points,
    coalesce(card_rows, 0) AS cards,
    coalesce(on_cards, 0) AS card_points,
    card_points - header_points AS difference,
    CASE
        WHEN total_issues_count IS NULL THEN 'no_header'
        WHEN cards = 0 THEN 'no_cards'
        WHEN abs(difference) <= 0.000001 THEN 'equal'
        ELSE 'differs'
    END AS verdict
FROM manager_metrics
FULL JOIN (
    SELECT manager, count(*) AS card_rows, sum(assigned_points) AS on_cards FROM member_sprint_metrics GROUP BY ALL
) USING (manager)
WHERE manager IS NOT NULL
