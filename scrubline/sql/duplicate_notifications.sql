-- Uploads whose notification row occurs more than once.
SELECT upload_id, any_value(object_key) AS object_key, count(*) AS copies
FROM uploads
GROUP BY upload_id
HAVING count(*) > 1
