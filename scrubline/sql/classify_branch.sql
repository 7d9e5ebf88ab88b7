-- Branch text labelled by the first matching branch rule.
SELECT upload_id, line_no, branch,
       CASE WHEN regexp_matches(lower(branch), 'computer|information technology|it|i.t') THEN 'Computer'
            WHEN regexp_matches(lower(branch), 'mechanical|mech') THEN 'Mechanical'
            WHEN regexp_matches(lower(branch), 'electronics|telecommunication|e&tc|extc|e and tc|entc') THEN 'Electronics and Telecommunication'
            WHEN regexp_matches(lower(branch), 'civil') THEN 'Civil'
            WHEN regexp_matches(lower(branch), 'math') THEN 'Mathematics'
            WHEN regexp_matches(lower(branch), 'phys') THEN 'Physics'
            WHEN regexp_matches(lower(branch), 'chem') THEN 'Chemical'
            WHEN regexp_matches(lower(branch), 'instru') THEN 'Instrumentation'
            WHEN regexp_matches(lower(branch), 'electrical') THEN 'Electrical'
            WHEN regexp_matches(lower(branch), 'bsc') THEN 'BSc'
            ELSE 'BE' END AS label
FROM dac_records
