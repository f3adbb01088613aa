-- uses: tidy_snapshots
WITH RECURSIVE sightings AS (
    SELECT
        person, execution_timestamp, snapshot_id,
        nullif(regexp_replace(lower(email), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '') AS address
    FROM tidy_snapshots
    WHERE person <> ''
), uses AS (
    SELECT DISTINCT person, address FROM sightings
), reached AS (
    SELECT person, person AS other FROM uses
    UNION
    SELECT r.person, b.person FROM reached r JOIN uses a ON a.person = r.other JOIN uses b USING (address)
), members AS (
    SELECT person, min(other) AS group_id FROM reached GROUP BY person
)
SELECT *
FROM members
JOIN (
    SELECT
        group_id,
        count(DISTINCT person) AS group_persons,
        count(DISTINCT address) AS group_addresses,
        last(person ORDER BY execution_timestamp, snapshot_id) AS current_person
    FROM sightings JOIN members USING (person)
    GROUP BY group_id
) USING (group_id)
