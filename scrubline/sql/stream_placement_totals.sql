-- Running placement totals over distinct lines per course and cleaned branch.
WITH t AS (
    SELECT DISTINCT 'dac' AS course, upload_id, line_no, CASE WHEN branch IS NULL OR lower(branch) = 'other' THEN grad_degree ELSE branch END AS txt, company_name FROM dac_records
    UNION ALL
    SELECT DISTINCT 'dbda' AS course, upload_id, line_no, CASE WHEN branch IS NULL OR lower(branch) = 'other' THEN grad_degree ELSE branch END AS txt, company_name FROM dbda_records
),
c AS (
    SELECT course, CASE WHEN regexp_matches(lower(txt), 'computer|information technology|it|i.t') THEN 'Computer'
            WHEN regexp_matches(lower(txt), 'mechanical|mech') THEN 'Mechanical'
            WHEN regexp_matches(lower(txt), 'electronics|telecommunication|e&tc|extc|e and tc|entc') THEN 'Electronics and Telecommunication'
            WHEN regexp_matches(lower(txt), 'civil') THEN 'Civil'
            WHEN regexp_matches(lower(txt), 'math') THEN 'Mathematics'
            WHEN regexp_matches(lower(txt), 'phys') THEN 'Physics'
            WHEN regexp_matches(lower(txt), 'chem') THEN 'Chemical'
            WHEN regexp_matches(lower(txt), 'instru') THEN 'Instrumentation'
            WHEN regexp_matches(lower(txt), 'electrical') THEN 'Electrical'
            WHEN regexp_matches(lower(txt), 'bsc') THEN 'BSc'
            ELSE 'BE' END AS branch_cleaned,
           CASE WHEN company_name IS NULL THEN 'No'
                WHEN lower(trim(company_name, ' ')) IN
                     ('fail', 'failed', '30 calls done', 'opted out for placement', 'out of placements') THEN 'No'
                ELSE 'Yes' END AS Is_Placed
    FROM t
)
SELECT course, branch_cleaned, count(*) AS lines, count(*) FILTER (WHERE Is_Placed = 'Yes') AS placed
FROM c GROUP BY course, branch_cleaned
