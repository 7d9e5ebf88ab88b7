-- Object keys created by two or more distinct uploads, with first and last.
WITH u AS (SELECT DISTINCT upload_id, object_key, event_time FROM uploads),
f AS (
    SELECT object_key, upload_id, event_time,
           row_number() OVER (PARTITION BY object_key ORDER BY event_time, upload_id) AS a,
           row_number() OVER (PARTITION BY object_key ORDER BY event_time DESC, upload_id DESC) AS b,
           count(*) OVER (PARTITION BY object_key) AS n
    FROM u
)
SELECT x.object_key, x.n AS uploads,
       x.upload_id AS first_upload_id, x.event_time AS first_event_time,
       y.upload_id AS last_upload_id, y.event_time AS last_event_time
FROM f x JOIN f y ON x.object_key = y.object_key AND y.b = 1
WHERE x.a = 1 AND x.n >= 2
