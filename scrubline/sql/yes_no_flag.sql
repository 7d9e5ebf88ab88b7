-- Preparatory-course answer reduced to yes or no.
SELECT upload_id, line_no, pre_ccat AS raw,
       CASE WHEN lower(trim(pre_ccat, ' ')) = 'yes' THEN 'yes' ELSE 'no' END AS pre_ccat
FROM dac_records
