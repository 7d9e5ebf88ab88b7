-- Each student's current line: per (course, trimmed 12-digit PRN), the line of
-- the upload created last, then the greatest upload_id, then line_no.
WITH u AS (SELECT DISTINCT upload_id, event_time FROM uploads),
r AS (
    SELECT 'dac' AS course, trim(prn, ' ') AS PRN, upload_id, line_no FROM dac_records
    UNION ALL
    SELECT 'dbda' AS course, trim(prn, ' ') AS PRN, upload_id, line_no FROM dbda_records
),
j AS (
    SELECT DISTINCT r.course, r.PRN, r.upload_id, r.line_no, u.event_time
    FROM r JOIN u USING (upload_id)
    WHERE regexp_full_match(r.PRN, '[0-9]{12}')
)
SELECT course, PRN, upload_id, line_no, event_time
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY course, PRN ORDER BY event_time DESC, upload_id DESC, line_no DESC) AS rn
    FROM j
)
WHERE rn = 1
