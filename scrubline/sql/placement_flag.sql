-- Placed unless the company field is NULL or a not-placed status.
SELECT upload_id, line_no, company_name AS Company_Name,
       CASE WHEN company_name IS NULL THEN 'No'
            WHEN lower(trim(company_name, ' ')) IN
                 ('fail', 'failed', '30 calls done', 'opted out for placement', 'out of placements') THEN 'No'
            ELSE 'Yes' END AS Is_Placed
FROM dac_records
