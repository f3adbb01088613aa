-- uses: scorecard_states
SELECT
    manager, assignee AS individual_name, email,
    max(capacity) AS capacity_points,
    sum(points) AS assigned_points,
    sum(if(done, points, 0)) AS completed_story_points,
    if(assigned_points > 0, round(completed_story_points / assigned_points * 100, 2), 0) AS rate_of_completion,
    CASE
        WHEN assigned_points > capacity_points THEN 'OVERALLOCATED'
        WHEN assigned_points < capacity_points * 0.7 THEN 'UNDERALLOCATED'
        ELSE 'BALANCED'
    END AS individual_allocation_status
FROM scorecard_states
GROUP BY manager, assignee, email
