-- Placed students with the recruiters among their placed offers and the best package in lakh.
WITH u AS (SELECT DISTINCT upload_id, event_time FROM uploads),
lines AS (
    SELECT 'dac' AS course, prn, upload_id, line_no, company_name FROM dac_records
    UNION ALL SELECT 'dbda', prn, upload_id, line_no, company_name FROM dbda_records
),
newest AS (
    SELECT course, trim(prn, ' ') AS PRN, company_name FROM lines JOIN u USING (upload_id)
    WHERE regexp_full_match(trim(prn, ' '), '[0-9]{12}')
    QUALIFY row_number() OVER (PARTITION BY course, trim(prn, ' ') ORDER BY event_time DESC, upload_id DESC, line_no DESC) = 1
),
offers AS (
    SELECT trim(PRN, ' ') AS PRN, trim(regexp_replace(lower(Company_Name), '\s+', ' ', 'g'), ' ') AS recruiter,
           TRY_CAST(nullif(regexp_extract(Package, '[0-9]+(\.[0-9]+)?'), '') AS DOUBLE) AS typed
    FROM package_offers
    WHERE Company_Name IS NOT NULL AND lower(trim(Company_Name, ' ')) NOT IN
          ('fail', 'failed', '30 calls done', 'opted out for placement', 'out of placements')
)
SELECT course, n.PRN, count(DISTINCT recruiter) AS recruiters,
       max(CASE WHEN typed >= 1000 THEN typed / 100000 WHEN typed > 0 THEN typed END) AS best_package
FROM newest n LEFT JOIN offers o ON o.PRN = n.PRN
WHERE company_name IS NOT NULL AND lower(trim(company_name, ' ')) NOT IN
      ('fail', 'failed', '30 calls done', 'opted out for placement', 'out of placements')
GROUP BY course, n.PRN
