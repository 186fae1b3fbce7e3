SELECT device_id, min(events_ts) OVER (PARTITION BY device_id) AS first_seen, events_ts AS last_seen,
    store_id, firmware, battery_pct
FROM {parsed_events}
WHERE device_id IS NOT NULL AND events_ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY device_id ORDER BY events_ts DESC, loaded_at DESC, raw_payload DESC, store_id DESC
) = 1
