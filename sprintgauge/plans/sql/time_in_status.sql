-- uses: status_spell_starts
SELECT
    project, status,
    count(hours) AS closed_spells,
    count(*) - count(hours) AS open_spells,
    avg(hours) AS mean_hours,
    median(hours) AS median_hours,
    max(hours) AS max_hours
FROM (
    SELECT *, date_sub('microsecond', execution_timestamp, lead(execution_timestamp) OVER timeline) / 3.6e9 AS hours
    FROM status_spell_starts
    WINDOW timeline AS (PARTITION BY issue_key ORDER BY execution_timestamp)
)
GROUP BY project, status
