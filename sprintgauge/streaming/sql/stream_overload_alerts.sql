-- uses: seat_loads
SELECT person, sprint_name, issues, assigned_points, capacity
FROM seat_loads
WHERE assigned_points > capacity * 1.3
