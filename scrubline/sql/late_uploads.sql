-- Notifications received more than an hour after the object was created.
SELECT DISTINCT upload_id, object_key, event_time, received_at,
       (epoch_us(received_at) - epoch_us(event_time)) // 1000000 AS delay_seconds
FROM uploads
WHERE epoch_us(received_at) - epoch_us(event_time) > 3600000000
