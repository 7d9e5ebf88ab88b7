-- Students first placed in and up to each month, per course and batch year.
WITH u AS (SELECT DISTINCT upload_id, event_time FROM uploads),
lines AS (
    SELECT 'dac' AS course, prn, upload_id, line_no, year, company_name FROM dac_records
    UNION ALL SELECT 'dbda', prn, upload_id, line_no, year, company_name FROM dbda_records
),
known AS (
    SELECT course, trim(prn, ' ') AS student, event_time, upload_id, line_no, year,
           company_name IS NOT NULL AND lower(trim(company_name, ' ')) NOT IN
               ('fail', 'failed', '30 calls done', 'opted out for placement', 'out of placements') AS placed
    FROM lines JOIN u USING (upload_id) WHERE regexp_full_match(trim(prn, ' '), '[0-9]{12}')
),
students AS (
    SELECT DISTINCT course, student,
           TRY_CAST(nullif(regexp_extract(first_value(year) OVER (
               PARTITION BY course, student ORDER BY event_time DESC, upload_id DESC, line_no DESC), '[0-9]{4}'), '') AS INT) AS batch_year,
           min(event_time) FILTER (placed) OVER (PARTITION BY course, student) AS placed_at
    FROM known
),
cohorts AS (SELECT course, batch_year, count(*) AS n FROM students GROUP BY ALL),
months AS (
    SELECT course, batch_year, CAST(date_trunc('month', placed_at) AS DATE) AS month, count(*) AS newly_placed
    FROM students WHERE placed_at IS NOT NULL GROUP BY ALL
)
SELECT m.course, m.batch_year, m.month, m.newly_placed,
       CAST(sum(e.newly_placed) AS BIGINT) AS placed_so_far, sum(e.newly_placed) / any_value(c.n) AS share_so_far
FROM months m
JOIN months e ON e.course = m.course AND e.batch_year IS NOT DISTINCT FROM m.batch_year AND e.month <= m.month
JOIN cohorts c ON c.course = m.course AND c.batch_year IS NOT DISTINCT FROM m.batch_year
GROUP BY m.course, m.batch_year, m.month, m.newly_placed
