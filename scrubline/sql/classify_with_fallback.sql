-- Branch label of the branch, or of the degree when the branch is NULL or 'other'.
WITH t AS (SELECT upload_id, line_no, branch, grad_degree, CASE WHEN branch IS NULL OR lower(branch) = 'other' THEN grad_degree ELSE branch END AS txt FROM dac_records)
SELECT upload_id, line_no, branch, grad_degree,
       CASE WHEN regexp_matches(lower(txt), 'computer|information technology|it|i.t') THEN 'Computer'
            WHEN regexp_matches(lower(txt), 'mechanical|mech') THEN 'Mechanical'
            WHEN regexp_matches(lower(txt), 'electronics|telecommunication|e&tc|extc|e and tc|entc') THEN 'Electronics and Telecommunication'
            WHEN regexp_matches(lower(txt), 'civil') THEN 'Civil'
            WHEN regexp_matches(lower(txt), 'math') THEN 'Mathematics'
            WHEN regexp_matches(lower(txt), 'phys') THEN 'Physics'
            WHEN regexp_matches(lower(txt), 'chem') THEN 'Chemical'
            WHEN regexp_matches(lower(txt), 'instru') THEN 'Instrumentation'
            WHEN regexp_matches(lower(txt), 'electrical') THEN 'Electrical'
            WHEN regexp_matches(lower(txt), 'bsc') THEN 'BSc'
            ELSE 'BE' END AS branch_cleaned
FROM t
