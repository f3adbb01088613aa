-- uses: sprint_metrics_by_run
SELECT as_of::DATE AS run_date, * EXCLUDE (as_of, loaded_before)
FROM sprint_metrics_by_run
WHERE as_of = loaded_before
