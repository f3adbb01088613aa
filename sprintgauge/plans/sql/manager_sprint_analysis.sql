-- uses: team_figures, member_allocation, active_sprints
SELECT
    t.*,
    (
        SELECT {
            'count': count(*),
            'individuals': coalesce(list({'individual_name': individual_name} ORDER BY individual_name NULLS FIRST), [])
        }
        FROM member_allocation
        WHERE manager = t.manager_name AND individual_allocation_status = 'OVERALLOCATED'
    ) AS overallocated_individuals
FROM team_figures t SEMI JOIN active_sprints USING (sprint_name)
