-- Placement-sheet PRNs used for two or more distinct student names.
WITH o AS (
    SELECT trim(PRN, ' ') AS PRN, regexp_replace(regexp_replace(lower(Name), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS nk
    FROM package_offers
    WHERE Name IS NOT NULL AND regexp_full_match(trim(PRN, ' '), '[0-9]{12}')
)
SELECT PRN, count(DISTINCT nk) AS names, count(*) AS rows, min(nk) AS first_name
FROM o GROUP BY PRN HAVING count(DISTINCT nk) >= 2
