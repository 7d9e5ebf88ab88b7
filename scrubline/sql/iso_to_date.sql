-- ISO date text typed as a date; anything else NULL.
SELECT upload_id, line_no, dob AS raw,
       CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(dob AS DATE) END AS dob
FROM dac_records
