-- Distinct spellings per normalised company key, with their frequencies.
WITH n AS (
    SELECT company_name AS c FROM dac_records
    UNION ALL SELECT company_name FROM dbda_records
    UNION ALL SELECT Company_Name FROM package_offers
),
g AS (
    SELECT regexp_replace(regexp_replace(lower(c), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS company_key, c AS spelling, count(*) AS rows
    FROM n WHERE c IS NOT NULL GROUP BY 1, 2
)
SELECT company_key, spelling, rows, count(*) OVER (PARTITION BY company_key) AS spellings FROM g
