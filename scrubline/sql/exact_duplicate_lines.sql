-- Lines delivered more than once, and whether every copy is identical.
SELECT 'dac' AS course, upload_id, line_no, count(*) AS copies, count(DISTINCT t) = 1 AS identical
FROM dac_records t GROUP BY upload_id, line_no HAVING count(*) > 1
UNION ALL
SELECT 'dbda' AS course, upload_id, line_no, count(*) AS copies, count(DISTINCT t) = 1 AS identical
FROM dbda_records t GROUP BY upload_id, line_no HAVING count(*) > 1
