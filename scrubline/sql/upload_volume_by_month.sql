-- CSV files and distinct record lines per course and UTC month of creation.
WITH f AS (
    SELECT DISTINCT upload_id,
           CASE WHEN starts_with(object_key, 'incoming/dac/') THEN 'dac' ELSE 'dbda' END AS course,
           date_trunc('month', CAST(timezone('UTC', event_time) AS DATE)) AS month
    FROM uploads
    WHERE (starts_with(object_key, 'incoming/dac/') OR starts_with(object_key, 'incoming/dbda/'))
      AND ends_with(object_key, '.csv')
),
l AS (
    SELECT DISTINCT 'dac' AS course, upload_id, line_no FROM dac_records
    UNION ALL
    SELECT DISTINCT 'dbda' AS course, upload_id, line_no FROM dbda_records
)
SELECT f.course, CAST(f.month AS DATE) AS month, count(DISTINCT f.upload_id) AS files,
       count(l.line_no) AS lines
FROM f LEFT JOIN l ON l.upload_id = f.upload_id AND l.course = f.course
GROUP BY f.course, f.month
