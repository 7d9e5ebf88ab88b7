-- Placement-sheet rows whose trimmed PRN matches no record line's trimmed PRN.
WITH k AS (
    SELECT trim(prn, ' ') AS known FROM dac_records WHERE prn IS NOT NULL
    UNION
    SELECT trim(prn, ' ') FROM dbda_records WHERE prn IS NOT NULL
)
SELECT PRN, Name, Company_Name, Package, count(*) AS rows,
       regexp_full_match(trim(PRN, ' '), '[0-9]{12}') AS valid_prn
FROM package_offers o
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.known = trim(o.PRN, ' '))
GROUP BY PRN, Name, Company_Name, Package
