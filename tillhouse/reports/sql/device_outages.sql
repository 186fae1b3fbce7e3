WITH gaps AS (
    SELECT device_id, lag(events_ts) OVER (PARTITION BY device_id ORDER BY events_ts) AS silent_from,
        events_ts AS silent_until, epoch(silent_until - silent_from) AS gap_seconds
    FROM (SELECT DISTINCT device_id, events_ts FROM iot_raw)
    WHERE device_id IS NOT NULL AND events_ts IS NOT NULL
)
SELECT *, median(gap_seconds) OVER (PARTITION BY device_id) AS usual_seconds
FROM gaps
QUALIFY gap_seconds > 3 * usual_seconds
