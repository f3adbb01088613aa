-- uses: sprint_calendar, rule_matches
SELECT sprint_name, sprint_end_date, active
FROM sprint_calendar ANTI JOIN rule_matches USING (sprint_name)
