-- Entrance-test rank: the first run of ASCII digits as an int.
SELECT upload_id, line_no, ccat_rank AS CCATrank_raw,
       TRY_CAST(regexp_extract(ccat_rank, '([0-9]+)', 1) AS INTEGER) AS CCATrank
FROM dac_records
