-- uses: sprint_issues
WITH uses AS (
    SELECT DISTINCT sprint_name, issue_key, unnest(regexp_split_to_array(lower(summary), '\PL+')) AS term
    FROM sprint_issues
), scored AS (
    SELECT sprint_name, term, count(*) AS issues, count(*) * count(*) / sum(count(*)) OVER (PARTITION BY term) AS score
    FROM uses
    WHERE length(term) >= 4
    GROUP BY sprint_name, term
)
SELECT
    sprint_name,
    row_number() OVER (PARTITION BY sprint_name ORDER BY score DESC, term) AS position,
    term, issues, score
FROM scored
WHERE issues >= 2
QUALIFY position <= 5
