-- Project grade: absences NULL, failures F, anything else as typed.
SELECT upload_id, line_no, project_grade AS raw,
       CASE WHEN lower(project_grade) LIKE '%ab%' THEN NULL
            WHEN lower(project_grade) LIKE '%fail%' THEN 'F'
            ELSE project_grade END AS grade
FROM dac_records
